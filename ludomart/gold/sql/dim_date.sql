SELECT
    strftime(midnight, '%Y%m%d')::INT AS date_id,
    midnight::DATE AS date,
    year(midnight)::INT AS year,
    quarter(midnight)::INT AS quarter,
    month(midnight)::INT AS month,
    day(midnight)::INT AS day,
    (isodow(midnight) - 1)::INT AS day_of_week,
    dayname(midnight) AS day_name,
    isodow(midnight) > 5 AS is_weekend
FROM (
    SELECT unnest(generate_series(
        coalesce(min(release_date), DATE '2000-01-01'), DATE '2026-02-02', INTERVAL 1 DAY
    )) AS midnight
    FROM silver_games
)
