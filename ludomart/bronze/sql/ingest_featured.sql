SELECT
    strftime(fetched_at, '%Y%m%d_%H%M') AS minute_key,
    ingest_seq AS response_seq,
    fetched_at AS extracted_at,
    body AS payload
FROM parsed_lists
WHERE source = 'featured' AND doc IS NOT NULL
QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY minute_key)
