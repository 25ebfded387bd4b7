SELECT appid, max(fetched_at) AS fetched_at, arg_max(player_count, fetched_at) AS player_count,
    min(fetched_at) AS first_seen_at
FROM fact_player_count
GROUP BY appid
