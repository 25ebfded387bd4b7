SELECT appid, dense_rank() OVER (ORDER BY firm) AS developer_id
FROM game_credits
WHERE role = 'developer'
