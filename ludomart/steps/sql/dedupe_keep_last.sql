SELECT appid, fetched_at, player_count, ingest_seq
FROM typed_polls
WHERE fault IS NULL
QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY appid, fetched_at)
