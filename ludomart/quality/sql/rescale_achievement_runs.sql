SELECT
    fetched_at,
    count(*) AS valid_rows,
    max(percent) AS max_raw,
    max(percent) <= 1 AS rescaled,
    count(*) FILTER (kept) AS rows_kept,
    avg(least(greatest(percent * factor, 0), 100)) FILTER (kept) AS mean_percent
FROM (
    SELECT *,
        if(max(percent) OVER (PARTITION BY fetched_at) <= 1, 100, 1) AS factor,
        ingest_seq = max(ingest_seq) OVER (PARTITION BY fetched_at, appid, achievement_name) AS kept
    FROM typed_rates
    WHERE fault IS NULL
)
GROUP BY fetched_at
