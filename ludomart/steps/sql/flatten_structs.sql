SELECT ingest_seq, coming_soon, currency, on_windows, on_mac, on_linux FROM typed_pages
