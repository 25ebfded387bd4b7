SELECT item.id AS category_id, item.description AS category_name
FROM (SELECT unnest(categories) AS item FROM silver_games)
WHERE item.id IS NOT NULL
GROUP BY category_id, category_name
QUALIFY row_number() OVER (
    PARTITION BY category_id ORDER BY count(item.description) DESC, category_name
) = 1
