SELECT ingest_seq, firm AS name FROM page_credits WHERE role = 'publisher'
