SELECT ingest_seq, dense_rank() OVER (ORDER BY name) AS publisher_id FROM explode_names
