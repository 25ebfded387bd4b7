SELECT table_name, rule, checked, violations
FROM (
    SELECT 'games' AS table_name, count(*) AS checked,
        count(*) - count(DISTINCT appid) AS duplicate_grain,
        count(*) FILTER (appid IS NULL) AS null_key,
        count(*) FILTER (price_final < 0 OR required_age < 0) AS out_of_range,
        NULL AS orphan_appid,
        NULL AS totals_mismatch
    FROM silver_games
    UNION ALL
    SELECT 'player_counts', count(*),
        count(*) - count(DISTINCT (appid, fetched_at)),
        count(*) FILTER (appid IS NULL OR fetched_at IS NULL),
        count(*) FILTER (player_count < 0),
        count(*) FILTER (appid NOT IN (SELECT appid FROM silver_games)),
        NULL
    FROM silver_player_counts
    UNION ALL
    SELECT 'reviews', count(*),
        count(*) - count(DISTINCT (appid, fetched_at)),
        count(*) FILTER (appid IS NULL OR fetched_at IS NULL),
        count(*) FILTER (
            total_reviews < 0 OR total_positive < 0 OR total_negative < 0 OR positive_ratio > 1
        ),
        count(*) FILTER (appid NOT IN (SELECT appid FROM silver_games)),
        count(*) FILTER (total_positive::HUGEINT + total_negative <> total_reviews)
    FROM silver_reviews
    UNION ALL
    SELECT 'achievements', count(*),
        count(*) - count(DISTINCT (appid, achievement_name, fetched_at)),
        count(*) FILTER (appid IS NULL OR achievement_name IS NULL OR fetched_at IS NULL),
        count(*) FILTER (percent < 0 OR percent > 100),
        count(*) FILTER (appid NOT IN (SELECT appid FROM silver_games)),
        NULL
    FROM silver_achievements
)
UNPIVOT (
    violations FOR rule IN (duplicate_grain, null_key, out_of_range, orphan_appid, totals_mismatch)
)
