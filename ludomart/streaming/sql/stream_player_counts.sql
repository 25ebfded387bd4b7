SELECT * FROM fact_player_count
