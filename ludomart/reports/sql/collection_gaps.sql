SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000 AS gap_hours
FROM (
    SELECT appid, lag(fetched_at) OVER (PARTITION BY appid ORDER BY fetched_at) AS gap_start,
        fetched_at AS gap_end
    FROM fact_player_count
)
WHERE gap_end > gap_start + INTERVAL 36 HOUR
