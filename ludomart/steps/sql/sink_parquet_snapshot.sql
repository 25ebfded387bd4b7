SELECT * FROM ingest_catalog SEMI JOIN replaced_catalog_days USING (snapshot_date)
UNION ALL
SELECT appid, name, make_timestamp(epoch_us(ingested_at)), snapshot_date
FROM app_catalog
ANTI JOIN replaced_catalog_days USING (snapshot_date)
