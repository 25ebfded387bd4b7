WITH sections AS (
    SELECT minute_key, extracted_at, unnest(json_keys(payload)) AS section,
        json_extract(unnest(json_extract(payload, '$.*')), '$.items[*]') AS items
    FROM ingest_featured
),
placed AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM sections
)
SELECT minute_key, section, pos::INT AS pos, TRY_CAST(item ->> 'id' AS BIGINT) AS appid,
    strftime(extracted_at, '%Y%m%d')::INT AS date_id, extracted_at,
    CASE WHEN json_type(item, 'name') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
        THEN item ->> 'name' END AS name,
    CASE WHEN json_type(item, 'discount_percent') LIKE '%BIGINT'
        THEN TRY_CAST(item ->> 'discount_percent' AS BIGINT) END AS discount_percent,
    CASE WHEN json_type(item, 'final_price') LIKE '%BIGINT'
        THEN TRY_CAST(item ->> 'final_price' AS BIGINT) / 100 END AS price_final,
    CASE WHEN json_type(item, 'currency') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
        THEN item ->> 'currency' END AS currency
FROM placed
WHERE json_type(item, 'id') LIKE '%BIGINT' AND appid IS NOT NULL
