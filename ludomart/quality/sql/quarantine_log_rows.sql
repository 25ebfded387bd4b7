SELECT log_name, ingest_seq, appid, coalesce(fault, 'superseded') AS reason,
    CASE WHEN fault IS NULL THEN winner END AS superseded_by
FROM (
    SELECT 'player_counts' AS log_name, ingest_seq, appid, fault,
        max(ingest_seq) OVER (PARTITION BY appid, fetched_at, fault) AS winner
    FROM typed_polls
    UNION ALL
    SELECT 'achievements', ingest_seq, appid, fault,
        max(ingest_seq) OVER (PARTITION BY appid, achievement_name, fetched_at, fault)
    FROM typed_rates
)
WHERE fault IS NOT NULL OR ingest_seq <> winner
