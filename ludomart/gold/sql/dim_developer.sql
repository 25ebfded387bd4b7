SELECT row_number() OVER (ORDER BY firm) AS developer_id, firm AS developer_name
FROM game_credits
WHERE role = 'developer'
GROUP BY firm
