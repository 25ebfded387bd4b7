SELECT ingest_seq, item.id, item.description
FROM (SELECT ingest_seq, unnest(genres) AS item FROM app_details)
WHERE item IS NOT NULL
