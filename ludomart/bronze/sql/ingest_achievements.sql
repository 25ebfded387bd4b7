WITH items AS (
    SELECT *, unnest(listed) AS item, generate_subscripts(listed, 1) AS place
    FROM (
        SELECT *, json_extract(doc, '$.achievementpercentages.achievements[*]') AS listed
        FROM judged_responses
        WHERE source = 'achievements' AND outcome = 'ok' AND appid IS NOT NULL
    )
)
SELECT
    ingest_seq AS response_seq,
    place::INT AS pos,
    appid,
    nullif(name, '') AS name,
    CASE WHEN json_type(item, 'name') NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT')
        THEN nullif(item ->> 'name', '') END AS achievement_name,
    CASE WHEN regexp_full_match(rate, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN rate::DOUBLE END AS percent,
    fetched_at
FROM (SELECT *, item ->> 'percent' AS rate FROM items)
