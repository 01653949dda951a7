SELECT session_id, min(account) AS user_id, min(ts) AS start_time, max(ts) AS end_time,
    count(*) AS step_length, count(DISTINCT nullif(click_category_id, -1)) AS category_count,
    count(DISTINCT action_date) AS load_days
FROM usable GROUP BY session_id
