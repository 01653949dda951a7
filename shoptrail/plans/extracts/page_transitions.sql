SELECT session_id, page_id AS from_page, next_page AS to_page, count(*) AS transition_count
FROM moves_in_range WHERE next_page IS NOT NULL GROUP BY ALL
