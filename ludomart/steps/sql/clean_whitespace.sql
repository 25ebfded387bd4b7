SELECT appid, name, snapshot_date,
    regexp_replace(name, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS clean
FROM app_catalog
