WITH newest AS (
    SELECT appid, fetched_at, [
        CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(trunc(TRY_CAST(text AS DECIMAL(38, 15))) AS BIGINT) END
        FOR text IN json_extract_string(
            doc -> 'query_summary',
            ['total_reviews', 'total_positive', 'total_negative', 'review_score']
        )
    ] AS numbers
    FROM judged_responses
    WHERE source = 'reviews' AND outcome = 'ok' AND appid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC, ingest_seq DESC) = 1
)
SELECT appid, fetched_at,
    numbers[1] AS total_reviews,
    numbers[2] AS total_positive,
    numbers[3] AS total_negative,
    numbers[4] AS review_score,
    CASE WHEN total_reviews > 0 THEN total_positive / total_reviews END AS positive_ratio,
    coalesce(total_reviews > 0, false) AS has_reviews
FROM newest
