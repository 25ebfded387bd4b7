SELECT appid, strftime(fetched_at, '%Y%m%d')::INT AS date_id, * EXCLUDE (appid, review_score_desc)
FROM silver_reviews
