SELECT row_number() OVER (ORDER BY firm) AS publisher_id, firm AS publisher_name
FROM game_credits
WHERE role = 'publisher'
GROUP BY firm
