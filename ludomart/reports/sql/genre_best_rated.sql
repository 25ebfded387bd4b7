WITH scored AS (
    SELECT appid, total_reviews, total_reviews::DOUBLE AS n, total_positive / n AS p,
        1.96::DOUBLE AS z,
        (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)))
            / (1 + z * z / n) AS score
    FROM latest_totals
    WHERE total_positive BETWEEN 1 AND total_reviews
)
SELECT genre_id, (row_number() OVER (PARTITION BY genre_id ORDER BY score DESC, appid))::INT AS pos,
    appid, name, total_reviews, score
FROM scored
JOIN game_genre USING (appid)
JOIN dim_game USING (appid)
WHERE genre_id IS NOT NULL
QUALIFY pos <= 10
