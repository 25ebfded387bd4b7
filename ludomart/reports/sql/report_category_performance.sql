SELECT category_id, category_name, count(*) AS games, count(rated) AS rated_games,
    coalesce(sum(total_reviews), 0)::BIGINT AS total_reviews,
    coalesce(sum(total_positive), 0)::BIGINT AS total_positive,
    sum(total_positive) / sum(total_reviews) AS positive_ratio
FROM dim_category
JOIN game_category USING (category_id)
LEFT JOIN (SELECT * FROM latest_totals WHERE rated) USING (appid)
GROUP BY category_id, category_name
