SELECT appid, dense_rank() OVER (ORDER BY firm) AS publisher_id
FROM game_credits
WHERE role = 'publisher'
