WITH years AS (
    SELECT genre_id, genre_name, year(release_date)::INT AS release_year, count(*) AS releases
    FROM dim_game JOIN game_genre USING (appid) JOIN dim_genre USING (genre_id)
    WHERE release_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
    coalesce(prior.releases, 0) AS previous_releases,
    this.releases - previous_releases AS release_change
FROM years this
LEFT JOIN years prior
    ON prior.genre_id = this.genre_id AND prior.release_year = this.release_year - 1
