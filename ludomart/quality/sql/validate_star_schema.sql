WITH facts AS (
    SELECT 'fact_player_count' AS table_name, appid, date_id FROM fact_player_count
    UNION ALL SELECT 'fact_reviews', appid, date_id FROM fact_reviews
    UNION ALL SELECT 'fact_achievements', appid, date_id FROM fact_achievements
),
bridges AS (
    SELECT 'genre' AS entity, appid, genre_id AS id FROM game_genre
    UNION ALL SELECT 'category', appid, category_id FROM game_category
    UNION ALL SELECT 'developer', appid, developer_id FROM game_developer
    UNION ALL SELECT 'publisher', appid, publisher_id FROM game_publisher
),
links AS (
    SELECT 'game_' || entity AS table_name, 'dim_' || entity AS dimension, id FROM bridges
    UNION ALL SELECT 'game_' || entity, 'dim_game', appid FROM bridges
    UNION ALL SELECT table_name, 'dim_game', appid FROM facts
    UNION ALL SELECT table_name, 'dim_date', date_id FROM facts
),
known AS (
    SELECT 'dim_genre' AS dimension, genre_id AS id FROM dim_genre
    UNION ALL SELECT 'dim_category', category_id FROM dim_category
    UNION ALL SELECT 'dim_developer', developer_id FROM dim_developer
    UNION ALL SELECT 'dim_publisher', publisher_id FROM dim_publisher
    UNION ALL SELECT 'dim_game', appid FROM dim_game
    UNION ALL SELECT 'dim_date', date_id FROM dim_date
)
SELECT table_name, dimension, count(*) AS checked, count(*) - count(links.id) AS null_keys,
    count(links.id) - count(known.id) AS unknown_keys
FROM links LEFT JOIN known USING (dimension, id)
GROUP BY table_name, dimension
