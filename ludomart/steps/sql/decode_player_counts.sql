SELECT * FROM ingest_player_counts
