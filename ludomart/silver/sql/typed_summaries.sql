-- Every review record with typed totals.
WITH numbers AS (
    SELECT
        ingest_seq,
        if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
            TRY_CAST(trunc(TRY_CAST(text AS DECIMAL(38, 15))) AS BIGINT), NULL) AS number,
        field
    FROM (SELECT ingest_seq, query_summary.* FROM review_snapshots)
    UNPIVOT INCLUDE NULLS (
        text FOR field IN (total_reviews, total_positive, total_negative, review_score)
    )
),
totals AS (
    SELECT
        ingest_seq,
        max(number) FILTER (field = 'total_reviews') AS total_reviews,
        max(number) FILTER (field = 'total_positive') AS total_positive,
        max(number) FILTER (field = 'total_negative') AS total_negative,
        max(number) FILTER (field = 'review_score') AS review_score
    FROM numbers
    GROUP BY ingest_seq
)
SELECT
    source_appid AS appid,
    CASE WHEN regexp_full_match(
        stamp, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'
    ) THEN make_timestamp(epoch_us(TRY_CAST(
        stamp || if(regexp_matches(stamp, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
        AS TIMESTAMPTZ
    ))) END AS fetched_at,
    total_reviews,
    total_positive,
    total_negative,
    review_score,
    query_summary.review_score_desc AS review_score_desc,
    CASE WHEN total_reviews > 0 THEN total_positive / total_reviews END AS positive_ratio,
    coalesce(total_reviews > 0, false) AS has_reviews,
    ingest_seq,
    snapshot_date
FROM (SELECT *, extracted_timestamp AS stamp FROM review_snapshots)
JOIN totals USING (ingest_seq)
