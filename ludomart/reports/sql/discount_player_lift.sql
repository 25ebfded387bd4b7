SELECT
    poll.appid,
    count(*) FILTER (discount > 0) AS discounted_polls,
    count(*) FILTER (discount = 0) AS regular_polls,
    avg(player_count) FILTER (discount > 0) AS discounted_mean,
    avg(player_count) FILTER (discount = 0) AS regular_mean,
    discounted_mean / nullif(regular_mean, 0) AS lift
FROM fact_player_count poll
ASOF JOIN snapshot_games page
    ON poll.appid = page.appid AND poll.fetched_at::DATE >= page.snapshot_date
GROUP BY poll.appid
HAVING discounted_polls > 0 AND regular_polls > 0
