WITH RECURSIVE reached(origin, firm) AS (
    SELECT studio, studio FROM studio_links GROUP BY studio HAVING studio = min(partner)
    UNION
    SELECT origin, partner FROM reached JOIN studio_links ON studio = firm WHERE partner > origin
),
named AS (SELECT firm, min(origin) AS group_name FROM reached GROUP BY firm),
sizes AS (
    SELECT group_name, count(DISTINCT firm) AS group_studios, count(DISTINCT appid) AS group_games
    FROM named JOIN game_credits USING (firm)
    GROUP BY group_name
)
SELECT firm AS studio_name, group_name, group_studios, group_games
FROM named JOIN sizes USING (group_name)
