SELECT coalesce(min(release_date), DATE '2000-01-01') AS first_day FROM silver_games
