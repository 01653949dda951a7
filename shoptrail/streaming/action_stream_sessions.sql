SELECT session_id, min(ts) AS start_time, first(page_id ORDER BY ts, page_id) AS entry_page,
    last(page_id ORDER BY ts, page_id) AS exit_page,
    date_diff('second', min(ts), max(ts)) AS visit_length, count(*) AS step_length
FROM usable GROUP BY session_id
