SELECT
    appid,
    date_id,
    count(*) AS polls,
    min(player_count) AS min_players,
    max(player_count) AS peak_players,
    avg(player_count) AS mean_players,
    first(fetched_at ORDER BY player_count DESC, fetched_at) AS peak_at,
    last(player_count ORDER BY fetched_at) AS last_players
FROM fact_player_count
GROUP BY appid, date_id
