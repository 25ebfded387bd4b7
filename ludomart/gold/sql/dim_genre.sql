SELECT item.id AS genre_id, item.description AS genre_name
FROM (SELECT unnest(genres) AS item FROM silver_games)
WHERE item.id IS NOT NULL
GROUP BY genre_id, genre_name
QUALIFY row_number() OVER (
    PARTITION BY genre_id ORDER BY count(item.description) DESC, genre_name
) = 1
