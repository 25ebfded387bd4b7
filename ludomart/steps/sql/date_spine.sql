SELECT appid, unnest(generate_series(min(stat_date), max(stat_date), INTERVAL 1 DAY))::DATE AS date
FROM daily_peaks
GROUP BY appid
