SELECT *
FROM (SELECT unnest(['details', 'reviews', 'owners']) AS source, appid, name FROM eligible_apps)
ANTI JOIN (
    SELECT * FROM (
        SELECT 'details' AS source, source_appid AS appid, snapshot_date FROM app_details
        UNION ALL SELECT 'reviews', source_appid, snapshot_date FROM review_snapshots
        UNION ALL SELECT 'owners', appid, snapshot_date FROM owner_estimates
    )
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM app_catalog)
) USING (source, appid)
