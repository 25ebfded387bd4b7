SELECT year(release_date)::INT AS release_year, currency, count(*) AS priced_games,
    min(price_final) AS min_price,
    median(price_final) AS median_price,
    max(price_final) AS max_price
FROM dim_game
WHERE price_final IS NOT NULL
GROUP BY ALL
