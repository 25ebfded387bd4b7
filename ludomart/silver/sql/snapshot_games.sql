-- The winning page of each game in each snapshot.
SELECT *
FROM typed_pages
WHERE type = 'game'
QUALIFY row_number() OVER (
    PARTITION BY appid, snapshot_date ORDER BY fetched_at DESC NULLS LAST, ingest_seq DESC
) = 1
