SELECT
    run_no,
    layer,
    table_name,
    if(never_built OR (run_no = 2 AND table_name = 'reviews'), 'skipped', 'built') AS status,
    if(never_built, NULL, size) AS row_count
FROM (
    SELECT *, unnest([1, 2]) AS run_no, table_name LIKE '%achievements' AS never_built
    FROM (
        SELECT 'silver' AS layer, table_name, rows_written AS size FROM load_silver
        UNION ALL SELECT 'gold', table_name, row_count FROM load_gold
    )
)
