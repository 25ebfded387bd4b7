SELECT ingest_seq, strftime(fetched_at, '%Y%m%d')::INT AS date_id FROM typed_rates
