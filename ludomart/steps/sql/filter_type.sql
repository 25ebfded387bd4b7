SELECT ingest_seq, snapshot_date, source_appid, name FROM app_details WHERE type = 'game'
