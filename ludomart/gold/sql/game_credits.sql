-- The firms of each game of the newest snapshot.
SELECT appid, role, firm
FROM snapshot_games
JOIN page_credits USING (ingest_seq)
WHERE snapshot_date = (SELECT max(snapshot_date) FROM app_details)
