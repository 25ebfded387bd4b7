SELECT appid, release_date,
    year(release_date)::INT AS year,
    quarter(release_date)::INT AS quarter,
    month(release_date)::INT AS month,
    day(release_date)::INT AS day,
    (isodow(release_date) - 1)::INT AS day_of_week,
    dayname(release_date) AS day_name,
    isodow(release_date) > 5 AS is_weekend
FROM silver_games
