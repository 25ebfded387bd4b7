-- Each app's most recent review totals, and whether they count as a rating.
SELECT *, coalesce(total_reviews > 0 AND total_positive IS NOT NULL, false) AS rated
FROM fact_reviews
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY appid)
