WITH hours AS (
    SELECT start_time::DATE AS start_date, hour(start_time)::INT AS start_hour,
        count(*) AS session_count
    FROM segment GROUP BY ALL
)
SELECT *, least(
    session_count,
    session_count * (SELECT 1000 // greatest(count(DISTINCT start_date), 1) FROM hours)
        // day_sessions
) AS quota
FROM (
    SELECT *, sum(session_count) OVER (PARTITION BY start_date)::BIGINT AS day_sessions FROM hours
)
