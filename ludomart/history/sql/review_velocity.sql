WITH days AS (
    SELECT appid, fetched_at::DATE AS day, total_reviews, total_positive
    FROM review_history
    WHERE total_reviews >= 0 AND total_positive >= 0
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY appid, date_id)
)
SELECT
    later.appid,
    earlier.day AS from_day,
    later.day AS to_day,
    later.total_reviews - earlier.total_reviews AS new_reviews,
    later.total_positive - earlier.total_positive AS new_positive,
    new_reviews / (to_day - from_day) AS reviews_per_day,
    CASE WHEN new_reviews > 0 THEN new_positive / new_reviews END AS new_positive_ratio
FROM days later
ASOF JOIN days earlier ON later.appid = earlier.appid AND later.day > earlier.day
