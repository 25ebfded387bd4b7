WITH weeks AS (
    SELECT genre_id, week_start, count(*) AS games, sum(peak)::BIGINT AS players,
        first(appid ORDER BY peak DESC, appid) AS top_appid
    FROM (
        SELECT appid, date_trunc('week', fetched_at)::DATE AS week_start, max(player_count) AS peak
        FROM fact_player_count
        GROUP BY ALL
    )
    JOIN game_genre USING (appid)
    WHERE genre_id IS NOT NULL
    GROUP BY genre_id, week_start
)
SELECT this.*, this.players / nullif(prior.players, 0) AS growth
FROM weeks this
LEFT JOIN weeks prior ON prior.genre_id = this.genre_id AND prior.week_start = this.week_start - 7
