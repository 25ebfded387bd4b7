WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY appid) AS size FROM app_tags QUALIFY size >= 5
)
SELECT a.appid AS appid_a, b.appid AS appid_b, count(*)::INT AS shared_tags,
    shared_tags / (a.size + b.size - shared_tags) AS jaccard
FROM sized a
JOIN sized b ON a.tag = b.tag AND a.appid < b.appid
GROUP BY a.appid, b.appid, a.size, b.size
HAVING 5 * shared_tags >= 4 * (a.size + b.size - shared_tags)
