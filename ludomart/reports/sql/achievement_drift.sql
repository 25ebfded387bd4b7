SELECT appid, achievement_name, count(*) AS observations,
    arg_min(percent, fetched_at) AS first_percent,
    arg_max(percent, fetched_at) AS last_percent,
    last_percent - first_percent AS drift,
    max(abs(step)) AS largest_step
FROM (
    SELECT *, percent - lag(percent) OVER (
        PARTITION BY appid, achievement_name ORDER BY fetched_at
    ) AS step
    FROM fact_achievements
)
GROUP BY appid, achievement_name
HAVING observations > 1
