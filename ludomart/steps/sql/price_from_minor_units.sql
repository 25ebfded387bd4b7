SELECT ingest_seq, is_free, price_final, currency FROM typed_pages
