SELECT
    snapshot_date,
    appid AS source_appid,
    name AS source_name,
    fetched_at AS extracted_at,
    CASE WHEN json_type(doc, '$.query_summary.total_reviews') LIKE '%BIGINT'
        THEN TRY_CAST(doc ->> '$.query_summary.total_reviews' AS BIGINT) END AS total_reviews,
    CASE WHEN json_type(doc, 'reviews') = 'ARRAY'
        THEN json_array_length(doc, 'reviews')::BIGINT END AS review_count,
    body AS payload
FROM first_successes found
WHERE source = 'reviews' AND NOT EXISTS (
    SELECT 1 FROM review_snapshots stored
    WHERE stored.source_appid = found.appid AND stored.snapshot_date = found.snapshot_date
)
