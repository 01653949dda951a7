WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', ts)::DATE AS monday FROM usable WHERE user_id <> -1
),
cohorts AS (
    SELECT user_id, min(monday) AS cohort_week,
        count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM weeks GROUP BY user_id
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_no, count(*) AS active_users,
    cohort_size, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (user_id) GROUP BY cohort_week, monday, cohort_size
