SELECT
    row_number() OVER (ORDER BY popular.pos NULLS LAST, md5('42:' || appid)) AS pos,
    appid,
    coalesce(popular.name, eligible.name) AS name,
    if(popular.pos IS NULL, 'random', 'popular') AS pool
FROM eligible_apps eligible
LEFT JOIN (SELECT * FROM popular_apps WHERE pos <= 240) popular USING (appid)
ORDER BY 1
LIMIT 600
