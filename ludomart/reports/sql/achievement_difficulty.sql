SELECT appid, fetched_at, count(*) AS achievements, median(percent) AS median_percent,
    count(*) FILTER (percent < 5) AS rare_achievements,
    first(achievement_name ORDER BY percent, achievement_name) AS rarest_name,
    min(percent) AS rarest_percent
FROM fact_achievements
GROUP BY appid, fetched_at
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY appid)
