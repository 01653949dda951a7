SELECT session_id, min(account) AS user_id, min(ts) AS start_time, max(ts) AS end_time,
    count(*) AS step_length, date_diff('second', min(ts), max(ts)) AS visit_length
FROM usable SEMI JOIN segment USING (session_id) WHERE in_range GROUP BY session_id
