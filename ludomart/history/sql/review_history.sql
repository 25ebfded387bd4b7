SELECT appid, snapshot_date, strftime(fetched_at, '%Y%m%d')::INT AS date_id, fetched_at,
    total_reviews, total_positive, total_negative, review_score, positive_ratio, has_reviews
FROM typed_summaries
WHERE fetched_at IS NOT NULL
QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY appid, fetched_at)
