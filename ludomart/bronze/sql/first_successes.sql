-- Per source, app and day, the first usable response.
SELECT *, fetched_at::DATE AS snapshot_date
FROM judged_responses
WHERE outcome = 'ok' AND appid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, appid, snapshot_date ORDER BY ingest_seq) = 1
