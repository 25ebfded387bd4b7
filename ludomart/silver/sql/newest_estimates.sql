-- The owner record that counts for each app.
SELECT *
FROM owner_estimates
WHERE snapshot_date = (SELECT max(snapshot_date) FROM owner_estimates) AND appid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY ingest_seq DESC) = 1
