SELECT 'dim_game' AS table_name, count(*) AS row_count, count(DISTINCT appid) AS apps, NULL AS dates
FROM dim_game
UNION ALL SELECT 'dim_genre', count(*), NULL, NULL FROM dim_genre
UNION ALL SELECT 'game_genre', count(*), count(DISTINCT appid), NULL FROM game_genre
UNION ALL SELECT 'dim_category', count(*), NULL, NULL FROM dim_category
UNION ALL SELECT 'game_category', count(*), count(DISTINCT appid), NULL FROM game_category
UNION ALL SELECT 'dim_developer', count(*), NULL, NULL FROM dim_developer
UNION ALL SELECT 'game_developer', count(*), count(DISTINCT appid), NULL FROM game_developer
UNION ALL SELECT 'dim_publisher', count(*), NULL, NULL FROM dim_publisher
UNION ALL SELECT 'game_publisher', count(*), count(DISTINCT appid), NULL FROM game_publisher
UNION ALL SELECT 'dim_date', count(*), NULL, count(DISTINCT date_id) FROM dim_date
UNION ALL SELECT 'fact_player_count', count(*), count(DISTINCT appid), count(DISTINCT date_id)
FROM fact_player_count
UNION ALL SELECT 'fact_reviews', count(*), count(DISTINCT appid), count(DISTINCT date_id)
FROM fact_reviews
UNION ALL SELECT 'fact_achievements', count(*), count(DISTINCT appid), count(DISTINCT date_id)
FROM fact_achievements
