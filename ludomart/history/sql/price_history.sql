WITH starts AS (
    SELECT *
    FROM snapshot_games
    WINDOW pages AS (PARTITION BY appid ORDER BY snapshot_date)
    QUALIFY row_number() OVER pages = 1
        OR price_final IS DISTINCT FROM lag(price_final) OVER pages
        OR currency IS DISTINCT FROM lag(currency) OVER pages
)
SELECT
    appid,
    (row_number() OVER versions)::INT AS version_no,
    price_final,
    currency,
    snapshot_date AS valid_from,
    lead(snapshot_date) OVER versions AS valid_to,
    lead(snapshot_date) OVER versions IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY appid ORDER BY snapshot_date)
