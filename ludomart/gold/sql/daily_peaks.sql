SELECT appid, fetched_at::DATE AS stat_date, max(player_count) AS peak_players
FROM fact_player_count
GROUP BY ALL
