SELECT ingest_seq, snapshot_date, appid, owners FROM owner_estimates
UNION ALL
SELECT
    (SELECT coalesce(max(ingest_seq), 0) FROM owner_estimates)
        + row_number() OVER (ORDER BY response_seq),
    snapshot_date, appid, owners
FROM added_estimates
