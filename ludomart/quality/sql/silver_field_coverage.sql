SELECT table_name, column_name, row_count, filled, filled / nullif(row_count, 0) AS coverage
FROM (
    SELECT 'games' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM silver_games
    UNION ALL BY NAME
    SELECT 'player_counts' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_player_counts
    UNION ALL BY NAME
    SELECT 'reviews' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM silver_reviews
    UNION ALL BY NAME
    SELECT 'achievements' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_achievements
)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
