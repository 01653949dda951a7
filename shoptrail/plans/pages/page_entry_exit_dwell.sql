SELECT page_id, count(*) AS view_count, count(*) FILTER (view_no = 1) AS entry_count,
    count(*) FILTER (next_page IS NULL) AS exit_count,
    count(*) FILTER (view_no = 1 AND next_page IS NULL) AS bounce_count,
    avg(date_diff('second', ts, next_ts)) AS mean_dwell_seconds
FROM moves GROUP BY page_id
