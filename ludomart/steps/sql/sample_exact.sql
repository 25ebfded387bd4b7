SELECT (row_number() OVER (ORDER BY md5('42:' || appid)))::INT AS pos, appid, name
FROM eligible_apps
QUALIFY pos <= 600
