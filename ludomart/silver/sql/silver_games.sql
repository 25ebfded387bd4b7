SELECT * EXCLUDE (ingest_seq, snapshot_date, discount, fetched_at)
FROM snapshot_games
WHERE snapshot_date = (SELECT max(snapshot_date) FROM app_details)
