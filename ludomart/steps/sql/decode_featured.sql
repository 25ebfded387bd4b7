SELECT * FROM ingest_featured
