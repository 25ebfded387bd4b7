SELECT year, month, count(appid) AS releases, count(*) FILTER (is_free) AS free_releases,
    (sum(count(appid)) OVER (ORDER BY year, month))::BIGINT AS releases_to_date
FROM dim_date
LEFT JOIN dim_game ON release_date = date
GROUP BY year, month
