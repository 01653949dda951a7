SELECT date_trunc('hour', click_time) AS hour_start,
    count(*) FILTER (delay <= 600000) AS on_time_count,
    count(*) FILTER (delay > 600000) AS late_count, max(delay) AS max_delay_ms
FROM (SELECT *, epoch_us(arrived_at) // 1000 - epoch_ms(click_time) AS delay FROM clicks)
GROUP BY ALL
