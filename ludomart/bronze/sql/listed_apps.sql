-- The newest top lists, chained.
SELECT appid,
    last(name ORDER BY list_no, pos) AS name,
    min(list_no) AS list_no,
    first(pos ORDER BY list_no, pos) AS pos
FROM (SELECT *, if(source = 'top_recent', 1, 2)::BIGINT AS list_no FROM top_list_ranks)
WHERE ingest_seq IN (SELECT max(ingest_seq) FROM list_responses GROUP BY source)
GROUP BY appid
