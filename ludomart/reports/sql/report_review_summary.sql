SELECT review_score, count(*) AS apps, count(*) FILTER (rated) AS rated_apps,
    coalesce(sum(total_reviews) FILTER (rated), 0)::BIGINT AS total_reviews,
    coalesce(sum(total_positive) FILTER (rated), 0)::BIGINT AS total_positive,
    coalesce(sum(total_negative) FILTER (rated), 0)::BIGINT AS total_negative,
    sum(total_positive) FILTER (rated) / sum(total_reviews) FILTER (rated) AS positive_ratio
FROM latest_totals
GROUP BY review_score
