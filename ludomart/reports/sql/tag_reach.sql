SELECT tag, count(*) AS apps,
    coalesce(sum(owners_low), 0)::BIGINT AS owners_low,
    coalesce(sum(owners_high), 0)::BIGINT AS owners_high,
    median(median_playtime) AS median_playtime
FROM app_tags
JOIN silver_owner_estimates USING (appid)
GROUP BY tag
