SELECT
    appid,
    item.review_id,
    item.author_id,
    item.language,
    item.review,
    item.voted_up,
    item.votes_up,
    CASE WHEN item.timestamp_created BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(item.timestamp_created * 1000000) END AS created_at,
    min(snapshot_date) OVER versions AS first_seen,
    max(snapshot_date) OVER versions AS last_seen
FROM (
    SELECT source_appid AS appid, ingest_seq, snapshot_date,
        unnest(reviews) AS item, generate_subscripts(reviews, 1) AS place
    FROM review_snapshots
)
WHERE item.review_id IS NOT NULL
WINDOW versions AS (PARTITION BY appid, item.review_id)
QUALIFY row_number() OVER (versions ORDER BY ingest_seq DESC, place DESC) = 1
