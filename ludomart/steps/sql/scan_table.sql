SELECT appid, is_free, price_final, currency FROM silver_games
