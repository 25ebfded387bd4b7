SELECT
    row_number() OVER (ORDER BY ingest_seq) AS record_no,
    appid,
    nullif(name, '') AS name,
    nullif(achievement_name, '') AS achievement_name,
    nullif(percent, '') AS percent,
    nullif(fetched_at, '') AS fetched_at
FROM achievement_log
