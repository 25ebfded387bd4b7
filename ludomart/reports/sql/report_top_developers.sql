SELECT (row_number() OVER (ORDER BY total_reviews DESC, developer_id))::INT AS pos, *
FROM (
    SELECT developer_id, developer_name, count(*) AS games,
        coalesce(sum(total_reviews), 0)::BIGINT AS total_reviews,
        sum(total_positive) / sum(total_reviews) AS positive_ratio
    FROM dim_developer
    JOIN game_developer USING (developer_id)
    LEFT JOIN (SELECT * FROM latest_totals WHERE rated) USING (appid)
    GROUP BY developer_id, developer_name
)
QUALIFY pos <= 25
