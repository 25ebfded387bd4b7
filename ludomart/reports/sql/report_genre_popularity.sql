WITH now AS (
    SELECT appid, player_count
    FROM fact_player_count
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY appid)
)
SELECT genre_id, genre_name, count(*) AS tracked_games,
    sum(player_count)::BIGINT AS current_players,
    (rank() OVER (ORDER BY sum(player_count) DESC))::INT AS players_rank
FROM dim_genre
JOIN game_genre USING (genre_id)
JOIN now USING (appid)
GROUP BY genre_id, genre_name
