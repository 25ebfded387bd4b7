WITH daily AS (
    SELECT source, list_date, max(ingest_seq) AS ingest_seq,
        lag(max(ingest_seq)) OVER (PARTITION BY source ORDER BY list_date) AS previous_seq
    FROM (SELECT *, fetched_at::DATE AS list_date FROM parsed_lists)
    WHERE ingest_seq IN (SELECT ingest_seq FROM top_list_ranks) OR len(json_keys(doc)) = 0
    GROUP BY source, list_date
)
SELECT daily.source, list_date, today.appid, today.name, today.pos,
    earlier.pos AS previous_pos, earlier.pos - today.pos AS places_gained
FROM daily
JOIN top_list_ranks today USING (ingest_seq)
LEFT JOIN top_list_ranks earlier
    ON earlier.ingest_seq = previous_seq AND earlier.appid = today.appid
