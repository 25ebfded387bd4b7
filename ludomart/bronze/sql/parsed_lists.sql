-- Every store-wide response, with its body if that is a JSON object delivered with status 200.
SELECT
    * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
    CASE WHEN status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
        THEN TRY_CAST(body AS JSON) END AS doc
FROM list_responses
