SELECT ingest_seq AS response_seq, fetched_at::DATE AS snapshot_date, appid AS requested_appid,
    name AS source_name, fetched_at AS extracted_at, body AS payload
FROM judged_responses
WHERE source = 'owners' AND outcome = 'ok' AND appid IS NOT NULL
