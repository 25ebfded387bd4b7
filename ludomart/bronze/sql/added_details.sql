-- The responses that become store-page records.
SELECT *
FROM first_successes found
WHERE source = 'details' AND NOT EXISTS (
    SELECT 1 FROM app_details stored
    WHERE stored.source_appid = found.appid AND stored.snapshot_date = found.snapshot_date
)
