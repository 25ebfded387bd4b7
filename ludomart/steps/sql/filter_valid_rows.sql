SELECT appid, achievement_name, percent, fetched_at, ingest_seq FROM typed_rates WHERE fault IS NULL
