WITH players AS (
    SELECT appid, count(*) AS polls, arg_max(player_count, fetched_at) AS latest_players,
        max(player_count) AS peak_players, avg(player_count) AS mean_players
    FROM fact_player_count
    GROUP BY appid
),
rates AS (
    SELECT appid, count(*) AS achievements, avg(percent) AS mean_percent
    FROM fact_achievements
    GROUP BY appid, fetched_at
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY appid)
)
SELECT appid, name, coalesce(polls, 0) AS polls, latest_players, peak_players, mean_players,
    total_reviews, total_positive, review_score, positive_ratio,
    coalesce(achievements, 0) AS achievements, mean_percent
FROM dim_game
LEFT JOIN players USING (appid)
LEFT JOIN latest_totals USING (appid)
LEFT JOIN rates USING (appid)
