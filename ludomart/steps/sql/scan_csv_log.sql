SELECT ingest_seq, appid, nullif(name, '') AS name, nullif(player_count, '') AS player_count,
    nullif(fetched_at, '') AS fetched_at
FROM player_count_log
