SELECT minute_key, response_seq, length(payload)::INT AS size FROM ingest_featured
