SELECT snapshot_date, source_appid, ingest_seq, extracted_timestamp
FROM app_details
SEMI JOIN snapshot_games USING (ingest_seq)
