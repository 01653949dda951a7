SELECT keyword, next_keyword, count(*) AS refinement_count,
    count(DISTINCT session_id) AS session_count
FROM (
    SELECT session_id, search_keyword AS keyword,
        lead(search_keyword) OVER searches AS next_keyword,
        date_diff('second', ts, lead(ts) OVER searches) AS pause
    FROM usable WHERE search_keyword <> ''
    WINDOW searches AS (PARTITION BY session_id ORDER BY ts, search_keyword)
)
WHERE keyword <> next_keyword AND pause <= 120
GROUP BY ALL HAVING session_count >= 2
