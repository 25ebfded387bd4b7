SELECT feed, instant::DATE AS fetch_date, count(*) AS rows_written
FROM (
    SELECT 'catalog' AS feed, ingested_at AS instant
    FROM ingest_catalog SEMI JOIN replaced_catalog_days USING (snapshot_date)
    UNION ALL SELECT 'details', fetched_at FROM added_details
    UNION ALL SELECT 'player_counts', fetched_at FROM ingest_player_counts
    UNION ALL SELECT 'reviews', extracted_at FROM ingest_reviews
    UNION ALL SELECT 'achievements', fetched_at FROM ingest_achievements
    UNION ALL SELECT 'owners', extracted_at FROM ingest_owner_estimates
    UNION ALL SELECT 'featured', extracted_at FROM ingest_featured
)
GROUP BY ALL
