SELECT ingest_seq, given.short_description, typed.short_description AS clean
FROM app_details given JOIN typed_pages typed USING (ingest_seq)
