SELECT click_date, strftime(click_time, '%H') AS click_hour,
    strftime(click_time, '%M') AS click_minute, ad_id, count(*) AS click_count
FROM genuine_clicks
WHERE arrived_at < date_trunc('minute', click_time) + INTERVAL '3 days 1 minute'
GROUP BY ALL
