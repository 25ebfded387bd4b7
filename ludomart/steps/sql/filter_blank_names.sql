SELECT * REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at)
FROM app_catalog
WHERE NOT regexp_full_match(name, '[\pZ\t-\r\x1c-\x1f\x85]*')
