-- Every ordered pair of studios that share a game, a studio with itself included.
SELECT one.firm AS studio, other.firm AS partner, count(DISTINCT appid) AS games
FROM game_credits one
JOIN game_credits other USING (appid)
GROUP BY ALL
