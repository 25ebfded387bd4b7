SELECT
    row_number() OVER (ORDER BY min(snapshot_date), firm) AS publisher_id,
    firm AS publisher_name,
    min(snapshot_date) AS first_seen
FROM snapshot_games
JOIN page_credits USING (ingest_seq)
WHERE role = 'publisher'
GROUP BY firm
