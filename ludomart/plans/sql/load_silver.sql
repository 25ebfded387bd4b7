WITH inputs AS (
    SELECT 'games' AS table_name, count(*) AS rows_read, count(*) FILTER (type = 'game') AS valid
    FROM app_details WHERE snapshot_date = (SELECT max(snapshot_date) FROM app_details)
    UNION ALL
    SELECT 'player_counts', count(*), count(*) - count(fault) FROM typed_polls
    UNION ALL
    SELECT 'reviews', count(*), count(fetched_at)
    FROM typed_summaries WHERE snapshot_date = (SELECT max(snapshot_date) FROM review_snapshots)
    UNION ALL
    SELECT 'achievements', count(*), count(*) - count(fault) FROM typed_rates
),
outputs AS (
    SELECT 'games' AS table_name, count(*) AS rows_written, count(DISTINCT appid) AS apps,
        NULL AS timestamps, NULL AS with_reviews
    FROM silver_games
    UNION ALL
    SELECT 'player_counts', count(*), count(DISTINCT appid), count(DISTINCT fetched_at), NULL
    FROM silver_player_counts
    UNION ALL
    SELECT 'reviews', count(*), count(DISTINCT appid), count(DISTINCT fetched_at),
        count(*) FILTER (has_reviews)
    FROM silver_reviews
    UNION ALL
    SELECT 'achievements', count(*), count(DISTINCT appid), count(DISTINCT fetched_at), NULL
    FROM silver_achievements
)
SELECT table_name, rows_read, rows_read - valid AS rows_invalid,
    valid - rows_written AS rows_duplicate, rows_written, apps, timestamps, with_reviews
FROM inputs JOIN outputs USING (table_name)
