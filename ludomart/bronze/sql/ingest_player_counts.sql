SELECT
    ingest_seq AS response_seq,
    appid,
    nullif(name, '') AS name,
    CASE WHEN json_type(doc, '$.response.player_count') LIKE '%BIGINT'
        THEN TRY_CAST(doc ->> '$.response.player_count' AS BIGINT) END AS player_count,
    fetched_at
FROM judged_responses
WHERE source = 'player_counts' AND outcome = 'ok' AND appid IS NOT NULL
