SELECT * FROM ingest_achievements
