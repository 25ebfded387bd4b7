SELECT ingest_seq, log.fetched_at AS given, typed.fetched_at
FROM player_count_log log JOIN typed_polls typed USING (ingest_seq)
