SELECT * EXCLUDE (ingest_seq, snapshot_date)
FROM typed_summaries
WHERE snapshot_date = (SELECT max(snapshot_date) FROM review_snapshots) AND fetched_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY appid, fetched_at ORDER BY ingest_seq DESC) = 1
