SELECT genre_id, peak_at::DATE AS stat_date, count(*) AS games,
    sum(last_players)::BIGINT AS players
FROM daily_player_stats
JOIN game_genre USING (appid)
WHERE genre_id IS NOT NULL
GROUP BY ALL
