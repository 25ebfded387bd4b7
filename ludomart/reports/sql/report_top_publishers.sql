SELECT (row_number() OVER (ORDER BY total_reviews DESC, publisher_id))::INT AS pos, *
FROM (
    SELECT publisher_id, publisher_name, count(*) AS games,
        coalesce(sum(total_reviews), 0)::BIGINT AS total_reviews,
        sum(total_positive) / sum(total_reviews) AS positive_ratio
    FROM dim_publisher
    JOIN game_publisher USING (publisher_id)
    LEFT JOIN (SELECT * FROM latest_totals WHERE rated) USING (appid)
    GROUP BY publisher_id, publisher_name
)
QUALIFY pos <= 25
