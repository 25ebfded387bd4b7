-- The days on which a good landed run is no older and no smaller than the stored snapshot.
WITH good_runs AS (
    SELECT fetched_at::DATE AS snapshot_date, fetched_at,
        (SELECT count(*) FROM ingest_catalog WHERE ingested_at = fetched_at) AS apps
    FROM (
        SELECT fetched_at FROM judged_responses WHERE source = 'catalog'
        GROUP BY fetched_at HAVING bool_and(outcome = 'ok')
    )
)
SELECT snapshot_date
FROM good_runs
LEFT JOIN (
    SELECT snapshot_date, make_timestamp(epoch_us(max(ingested_at))) AS taken_at, count(*) AS held
    FROM app_catalog
    GROUP BY snapshot_date
) USING (snapshot_date)
WHERE taken_at IS NULL OR fetched_at > taken_at OR fetched_at = taken_at AND apps >= held
