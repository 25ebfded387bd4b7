WITH sections AS (
    SELECT page_no, extracted_at, unnest(json_keys(payload)) AS section,
        unnest(json_extract(payload, '$.*')) AS content
    FROM (SELECT *, row_number() OVER (ORDER BY extracted_at) AS page_no FROM ingest_featured)
),
items AS (
    SELECT section, page_no, extracted_at,
        TRY_CAST(item ->> 'id' AS BIGINT) AS appid,
        CASE WHEN json_type(item, 'discount_percent') LIKE '%BIGINT'
            THEN TRY_CAST(item ->> 'discount_percent' AS BIGINT) END AS discount
    FROM (SELECT *, unnest(json_extract(content, '$.items[*]')) AS item FROM sections)
    WHERE json_type(item, 'id') LIKE '%BIGINT'
)
SELECT section, appid, min(extracted_at) AS first_at, max(extracted_at) AS last_at,
    count(DISTINCT page_no) AS sightings, max(discount) AS max_discount
FROM (
    SELECT *, page_no - dense_rank() OVER (PARTITION BY section, appid ORDER BY page_no) AS spell
    FROM items
)
GROUP BY section, appid, spell
