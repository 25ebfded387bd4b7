SELECT 'details' AS source, appid, name
FROM eligible_apps
WHERE appid NOT IN (SELECT source_appid FROM scan_latest_json)
