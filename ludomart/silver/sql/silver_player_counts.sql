SELECT appid, fetched_at, player_count
FROM typed_polls
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY appid, fetched_at ORDER BY ingest_seq DESC) = 1
