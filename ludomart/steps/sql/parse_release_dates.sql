SELECT ingest_seq, page.release_date.date AS given, typed.release_date
FROM app_details page JOIN typed_pages typed USING (ingest_seq)
