SELECT id, description
FROM explode_structs
WHERE id IS NOT NULL
GROUP BY id, description
QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(description) DESC, description) = 1
