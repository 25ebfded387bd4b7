-- The responses that become owner records.
SELECT
    ingest_seq AS response_seq,
    snapshot_date,
    found.appid AS requested_appid,
    CASE WHEN json_type(doc, 'appid') LIKE '%BIGINT'
        THEN TRY_CAST(doc ->> 'appid' AS BIGINT) END AS appid,
    CASE WHEN json_type(doc, 'owners') NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT')
        THEN doc ->> 'owners' END AS owners,
    fetched_at AS extracted_at,
    body AS payload
FROM first_successes found
WHERE source = 'owners' AND NOT EXISTS (
    SELECT 1 FROM owner_estimates stored
    WHERE stored.appid = found.appid AND stored.snapshot_date = found.snapshot_date
)
