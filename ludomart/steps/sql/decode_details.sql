SELECT ingest_seq AS response_seq, fetched_at::DATE AS snapshot_date, appid AS source_appid,
    fetched_at AS extracted_at,
    CASE WHEN json_type(entry, '$.data.type') NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT')
        THEN entry ->> '$.data.type' END AS type,
    CASE WHEN json_type(entry, '$.data.name') NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT')
        THEN entry ->> '$.data.name' END AS name
FROM judged_responses
WHERE source = 'details' AND outcome = 'ok'
