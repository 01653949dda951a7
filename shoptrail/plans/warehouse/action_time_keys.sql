SELECT strftime(ts, '%Y%m%d%H%M') AS minute_key, strftime(ts, '%Y%m%d') AS date_key,
    strftime(ts, '%Y-%m-%d') AS day_text, strftime(ts, '%Y-%m-%d_%H') AS date_hour,
    strftime(min(ts), '%Y-%m-%d %H:%M:%S') AS first_time,
    count(*) AS action_count, count(DISTINCT session_id) AS session_count
FROM usable GROUP BY ALL
