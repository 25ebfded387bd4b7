SELECT DISTINCT appid, item.tag AS tag
FROM (SELECT appid, unnest(tags) AS item FROM newest_estimates)
WHERE item.tag <> ''
