-- Each named app of each catalog snapshot, under its least name.
SELECT snapshot_date, appid, min(name) AS name
FROM app_catalog
WHERE NOT regexp_full_match(name, '[\pZ\t-\r\x1c-\x1f\x85]*')
GROUP BY ALL
