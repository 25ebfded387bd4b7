WITH entries AS (
    SELECT appid, genre_id, year(release_date)::INT AS release_year, is_free,
        greatest(total_reviews, 0) AS reviews
    FROM dim_game
    LEFT JOIN (SELECT * FROM game_genre WHERE genre_id IS NOT NULL) USING (appid)
    LEFT JOIN latest_totals USING (appid)
),
game_cells AS (
    SELECT grouping(genre_id, release_year, is_free)::INT AS rollup_level,
        genre_id, release_year, is_free, reviews
    FROM entries
    GROUP BY appid, reviews, CUBE (genre_id, release_year, is_free)
)
SELECT rollup_level, genre_id, release_year, is_free, count(*) AS games,
    sum(reviews)::BIGINT AS total_reviews
FROM game_cells
GROUP BY ALL
