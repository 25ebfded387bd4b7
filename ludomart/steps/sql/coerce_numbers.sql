SELECT ingest_seq, log.player_count AS given, typed.number, typed.player_count
FROM player_count_log log JOIN typed_polls typed USING (ingest_seq)
