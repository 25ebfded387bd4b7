SELECT DISTINCT ingest_seq, item.id AS category_id
FROM (SELECT ingest_seq, unnest(categories) AS item FROM app_details)
WHERE item IS NOT NULL
