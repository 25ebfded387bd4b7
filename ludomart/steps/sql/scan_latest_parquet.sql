SELECT * REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at)
FROM app_catalog
QUALIFY snapshot_date = max(snapshot_date) OVER ()
