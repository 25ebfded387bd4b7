SELECT DISTINCT appid, item.id AS genre_id
FROM (SELECT appid, unnest(genres) AS item FROM silver_games)
WHERE item IS NOT NULL
