WITH grid AS (
    SELECT appid, unnest((
        SELECT generate_series(min(stat_date), max(stat_date), INTERVAL 1 DAY) FROM daily_peaks
    ))::DATE AS stat_date
    FROM dim_game
)
SELECT grid.appid, grid.stat_date, peak_players,
    (grid.stat_date - polled.stat_date)::INT AS days_stale,
    avg(peak_players) OVER (
        PARTITION BY grid.appid ORDER BY grid.stat_date ROWS 6 PRECEDING
    ) AS mean_7d
FROM grid
ASOF LEFT JOIN daily_peaks polled
    ON grid.appid = polled.appid AND grid.stat_date >= polled.stat_date
