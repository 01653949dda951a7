WITH pauses AS (
    SELECT user_id, session_id, ts,
        ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 1800 SECOND AS after_pause
    FROM usable WHERE user_id <> -1
)
SELECT user_id, visit_no, min(ts) AS start_time, max(ts) AS end_time, count(*) AS step_length,
    count(DISTINCT session_id) AS session_count
FROM (
    SELECT *, 1 + count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY ts) AS visit_no
    FROM pauses
)
GROUP BY user_id, visit_no
