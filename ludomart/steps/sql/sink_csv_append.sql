SELECT ingest_seq, NULL AS response_seq, appid, nullif(player_count, '') AS player_count
FROM player_count_log
UNION ALL
SELECT
    (SELECT coalesce(max(ingest_seq), 0) FROM player_count_log)
        + row_number() OVER (ORDER BY response_seq),
    response_seq, appid, player_count::VARCHAR
FROM ingest_player_counts
