SELECT
    appid,
    achievement_name,
    least(greatest(percent * if(max(percent) OVER () <= 1, 100, 1), 0), 100) AS percent,
    fetched_at
FROM typed_rates
WHERE fault IS NULL
QUALIFY row_number() OVER (
    PARTITION BY appid, achievement_name, fetched_at ORDER BY ingest_seq DESC
) = 1
