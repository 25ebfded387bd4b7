SELECT row_number() OVER (ORDER BY list_no, listed.pos) AS pos, appid, name
FROM listed_apps listed
WHERE appid IN (SELECT appid FROM eligible_apps)
