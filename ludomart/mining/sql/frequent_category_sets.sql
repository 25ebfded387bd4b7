WITH RECURSIVE features AS (SELECT * FROM game_category WHERE category_id IS NOT NULL),
subsets(appid, ids) AS (
    SELECT appid, [category_id] FROM features
    UNION ALL
    SELECT appid, list_append(ids, category_id)
    FROM subsets JOIN features USING (appid)
    WHERE category_id > ids[-1]
)
SELECT array_to_string(ids, ',') AS category_ids, len(ids)::INT AS set_size, count(*) AS games,
    count(*) / (SELECT count(DISTINCT appid) FROM features) AS support
FROM subsets
WHERE len(ids) > 1
GROUP BY ids
HAVING games >= 3 AND 50 * games >= (SELECT count(DISTINCT appid) FROM features)
