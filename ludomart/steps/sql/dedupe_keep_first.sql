SELECT source_appid, ingest_seq, snapshot_date, type, name
FROM app_details
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY source_appid)
