WITH pages AS (SELECT * FROM judged_responses WHERE source = 'catalog'),
chosen AS (
    SELECT fetched_at
    FROM pages
    GROUP BY fetched_at
    HAVING bool_and(outcome = 'ok')
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY fetched_at::DATE)
)
SELECT
    CASE WHEN json_type(app, 'appid') LIKE '%BIGINT'
        THEN TRY_CAST(app ->> 'appid' AS BIGINT) END AS appid,
    CASE WHEN json_type(app, 'name') NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT')
        THEN app ->> 'name' END AS name,
    fetched_at AS ingested_at,
    fetched_at::DATE AS snapshot_date
FROM (
    SELECT fetched_at, unnest(json_extract(doc, '$.response.apps[*]')) AS app
    FROM pages JOIN chosen USING (fetched_at)
)
