SELECT ingest_seq, snapshot_date, source_appid, type, name, short_description
FROM app_details
QUALIFY snapshot_date = max(snapshot_date) OVER ()
