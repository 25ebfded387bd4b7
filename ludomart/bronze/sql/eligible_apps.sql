SELECT appid, name
FROM catalog_names
WHERE snapshot_date = (SELECT max(snapshot_date) FROM app_catalog)
