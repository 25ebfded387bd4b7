WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY week_start, section) AS total
    FROM (
        SELECT date_trunc('week', extracted_at)::DATE AS week_start, section, minute_key, appid,
            max(discount_percent) AS discount
        FROM fact_featured
        GROUP BY ALL
    )
)
SELECT week_start, section, genre_id, genre_name, count(*) AS sightings,
    count(DISTINCT appid) AS apps, count(*) / any_value(total) AS share,
    count(*) FILTER (discount > 0) AS discounted,
    avg(discount) FILTER (discount > 0) AS mean_discount
FROM seen
LEFT JOIN (SELECT * FROM game_genre WHERE genre_id IS NOT NULL) USING (appid)
LEFT JOIN dim_genre USING (genre_id)
GROUP BY week_start, section, genre_id, genre_name
