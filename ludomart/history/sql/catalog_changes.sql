WITH steps AS (
    SELECT snapshot_date AS later, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
    FROM app_catalog
    GROUP BY snapshot_date
    QUALIFY earlier IS NOT NULL
),
was AS (
    SELECT later, appid, name AS old_name FROM catalog_names JOIN steps ON snapshot_date = earlier
),
now AS (
    SELECT later, appid, name AS new_name FROM catalog_names JOIN steps ON snapshot_date = later
)
SELECT
    later AS snapshot_date,
    appid,
    if(old_name IS NULL, 'added', if(new_name IS NULL, 'removed', 'renamed')) AS change_type,
    old_name,
    new_name
FROM was FULL JOIN now USING (later, appid)
WHERE old_name IS DISTINCT FROM new_name
