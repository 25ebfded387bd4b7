WITH sightings AS (
    SELECT *, to_json((name, is_free, price_final, currency, release_date))::VARCHAR AS tracked
    FROM snapshot_games
),
compared AS (
    SELECT *, tracked <> lag(tracked) OVER (PARTITION BY appid ORDER BY snapshot_date) AS changed
    FROM sightings
)
SELECT appid, name, is_free, price_final, currency, release_date,
    min(snapshot_date) OVER game AS first_seen,
    max(snapshot_date) OVER game AS last_seen,
    count(*) FILTER (changed) OVER game AS changes
FROM compared
WINDOW game AS (PARTITION BY appid)
QUALIFY snapshot_date = last_seen
