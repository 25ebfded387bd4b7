SELECT appid, DATE '2026-02-02' - unnest(range(30))::INT AS date FROM dim_game
