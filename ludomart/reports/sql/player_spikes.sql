SELECT this.appid, this.stat_date, this.peak_players,
    median(prior.peak_players) AS baseline, count(*)::INT AS baseline_days
FROM daily_peaks this
JOIN daily_peaks prior
    ON prior.appid = this.appid AND this.stat_date - prior.stat_date BETWEEN 1 AND 7
GROUP BY this.appid, this.stat_date, this.peak_players
HAVING baseline_days >= 4 AND this.peak_players >= 20 AND this.peak_players >= 3 * baseline
