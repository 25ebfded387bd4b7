SELECT source, window_start, count(*) AS responses,
    count(*) FILTER (outcome NOT IN ('ok', 'no_data')) AS problems,
    count(*) FILTER (status = 429) AS throttled,
    problems / responses AS problem_share
FROM (
    SELECT source, status, outcome,
        time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM judged_responses
)
GROUP BY source, window_start
