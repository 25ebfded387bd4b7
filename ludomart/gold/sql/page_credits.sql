-- The clean firm names on every store page.
SELECT DISTINCT
    ingest_seq,
    role,
    regexp_replace(
        padded, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
    ) AS firm
FROM (
    SELECT ingest_seq, 'developer' AS role, unnest(developers) AS padded FROM app_details
    UNION ALL
    SELECT ingest_seq, 'publisher', unnest(publishers) FROM app_details
)
WHERE firm <> ''
