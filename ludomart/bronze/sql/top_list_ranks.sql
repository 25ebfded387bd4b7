-- The apps of every good top list.
WITH entries AS (
    SELECT ingest_seq, source, fetched_at,
        unnest(json_keys(doc))::BIGINT AS appid,
        unnest(json_extract(doc, '$.*')) AS entry,
        generate_subscripts(json_keys(doc), 1) AS place
    FROM parsed_lists
    WHERE source IN ('top_recent', 'top_alltime')
        AND list_bool_and([regexp_full_match(key, '[+-]?\d+') FOR key IN json_keys(doc)])
)
SELECT ingest_seq, source, fetched_at, appid,
    last(
        CASE WHEN json_type(entry, 'name') NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL')
        THEN entry ->> 'name' ELSE '' END ORDER BY place
    ) AS name,
    (row_number() OVER (PARTITION BY ingest_seq ORDER BY min(place)))::INT AS pos
FROM entries
GROUP BY ingest_seq, source, fetched_at, appid
