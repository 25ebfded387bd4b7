WITH players AS (
    SELECT appid,
        max(player_count) AS peak_players,
        first(fetched_at ORDER BY player_count DESC, fetched_at) AS peak_at,
        last(player_count ORDER BY fetched_at) AS latest_players
    FROM fact_player_count
    GROUP BY appid
)
SELECT (row_number() OVER (ORDER BY peak_players DESC, appid))::INT AS pos,
    appid, name, peak_players, peak_at, latest_players, total_reviews, positive_ratio
FROM dim_game
JOIN players USING (appid)
LEFT JOIN latest_totals USING (appid)
QUALIFY pos <= 100
