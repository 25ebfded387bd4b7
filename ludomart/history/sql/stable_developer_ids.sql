SELECT
    row_number() OVER (ORDER BY min(snapshot_date), firm) AS developer_id,
    firm AS developer_name,
    min(snapshot_date) AS first_seen
FROM snapshot_games
JOIN page_credits USING (ingest_seq)
WHERE role = 'developer'
GROUP BY firm
