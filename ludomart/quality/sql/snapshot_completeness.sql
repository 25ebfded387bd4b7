WITH seen AS (
    SELECT *, dense_rank() OVER (PARTITION BY source ORDER BY snapshot_date) AS snapshot_no
    FROM (
        SELECT 'details' AS source, snapshot_date, source_appid AS appid FROM app_details
        UNION SELECT 'reviews', snapshot_date, source_appid FROM review_snapshots
        UNION SELECT 'owners', snapshot_date, appid FROM owner_estimates WHERE appid IS NOT NULL
    )
),
days AS (
    SELECT this.source, this.snapshot_date, count(*) AS apps, count(prior.appid) AS kept
    FROM seen this
    LEFT JOIN seen prior
        ON (prior.source, prior.appid, prior.snapshot_no + 1)
            = (this.source, this.appid, this.snapshot_no)
    GROUP BY ALL
)
SELECT source, snapshot_date, apps,
    lag(apps) OVER in_order - kept AS missing_apps,
    kept / lag(apps) OVER in_order AS completeness
FROM days
WINDOW in_order AS (PARTITION BY source ORDER BY snapshot_date)
