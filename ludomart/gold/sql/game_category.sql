SELECT DISTINCT appid, item.id AS category_id
FROM (SELECT appid, unnest(categories) AS item FROM silver_games)
WHERE item IS NOT NULL
