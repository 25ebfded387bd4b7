SELECT * FROM ingest_catalog
