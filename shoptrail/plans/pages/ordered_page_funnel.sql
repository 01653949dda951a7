WITH RECURSIVE progress AS (
    SELECT DISTINCT session_id, 0 AS step, 0::BIGINT AS reached_at FROM moves_in_range
    UNION ALL
    SELECT session_id, step + 1, min(view_no)
    FROM progress JOIN moves_in_range USING (session_id)
    WHERE step < 7 AND page_id = step + 1 AND view_no > reached_at GROUP BY session_id, step
)
SELECT step::INT AS step, session_count,
    session_count / nullif(lag(session_count) OVER (ORDER BY step), 0) AS step_rate,
    session_count / nullif(first(session_count) OVER (ORDER BY step), 0) AS overall_rate
FROM (
    SELECT step, count(session_id) AS session_count
    FROM range(1, 8) steps(step) LEFT JOIN progress USING (step) GROUP BY step
)
