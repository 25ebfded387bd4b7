SELECT row_number() OVER (ORDER BY pool, place, md5('42:' || appid)) AS pos, appid, name, pool
FROM (
    SELECT pos AS place, appid, name, 'popular' AS pool FROM popular_quota
    UNION ALL
    SELECT 0, appid, name, 'random' FROM eligible_apps ANTI JOIN popular_quota USING (appid)
)
QUALIFY pos <= 150
