SELECT appid, achievement_name, strftime(fetched_at, '%Y%m%d')::INT AS date_id, fetched_at, percent
FROM silver_achievements
