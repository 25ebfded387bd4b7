SELECT source, outcome, count(*) AS responses, count(DISTINCT appid) AS apps,
    count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM judged_responses
GROUP BY source, outcome
