SELECT appid, name, is_free, price_final, currency, release_date, coming_soon, required_age,
    on_windows, on_mac, on_linux, short_description
FROM silver_games
