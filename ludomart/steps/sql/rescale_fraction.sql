SELECT *, least(greatest(given * if(rescaled, 100, 1), 0), 100) AS percent
FROM (
    SELECT ingest_seq, percent AS given, max(percent) OVER () <= 1 AS rescaled
    FROM filter_valid_rows
)
