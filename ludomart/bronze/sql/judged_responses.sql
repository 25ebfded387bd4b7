-- Every landed response with its parsed body and its outcome.
SELECT *,
    CASE
        WHEN status IS NULL THEN 'error'
        WHEN status = 403 AND source = 'achievements' THEN 'no_data'
        WHEN status = 429 AND source = 'details' THEN 'rate_limited'
        WHEN status <> 200 THEN 'failed'
        WHEN doc IS NULL THEN 'error'
        WHEN CASE source
            WHEN 'details' THEN (entry -> 'success')::VARCHAR = 'true'
            WHEN 'player_counts' THEN (doc -> '$.response.result')::VARCHAR IN ('1', '1.0')
            WHEN 'reviews' THEN (doc -> 'success')::VARCHAR IN ('1', '1.0')
            WHEN 'owners' THEN len(json_keys(doc)) > 0
            ELSE true
        END IS NOT TRUE THEN 'no_data'
        WHEN source = 'details' AND coalesce(json_type(entry, 'data'), '') <> 'OBJECT' THEN 'error'
        ELSE 'ok'
    END AS outcome
FROM (
    SELECT
        * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
        if(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', TRY_CAST(body AS JSON), NULL) AS doc,
        json_extract(doc, '$."' || appid || '"') AS entry
    FROM api_responses
)
