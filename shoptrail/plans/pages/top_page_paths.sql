SELECT array_to_string(pages, '_') AS path,
    row_number() OVER (ORDER BY count(DISTINCT session_id) DESC, pages)::INT AS path_rank,
    count(DISTINCT session_id) AS session_count, count(*) AS occurrence_count
FROM (
    SELECT session_id, list(page_id) OVER (
        PARTITION BY session_id ORDER BY view_no ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS pages
    FROM moves
)
WHERE len(pages) = 4 GROUP BY pages QUALIFY path_rank <= 100
