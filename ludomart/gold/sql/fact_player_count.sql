SELECT appid, strftime(fetched_at, '%Y%m%d')::INT AS date_id, fetched_at, player_count
FROM silver_player_counts
