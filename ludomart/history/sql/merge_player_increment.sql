WITH earlier AS (
    SELECT appid, fetched_at, arg_max(player_count, ingest_seq) AS old_count
    FROM typed_polls
    WHERE fault IS NULL AND ingest_seq <= (
        SELECT max(ingest_seq) - (max(ingest_seq)::HUGEINT - min(ingest_seq)) // 10
        FROM player_count_log
    )
    GROUP BY ALL
)
SELECT appid, fetched_at, date_id, if(old_count IS NULL, 'insert', 'update') AS action,
    old_count, player_count AS new_count
FROM fact_player_count
LEFT JOIN earlier USING (appid, fetched_at)
WHERE old_count IS DISTINCT FROM player_count
