SELECT click_date, strftime(click_time, '%H') AS click_hour,
    strftime(click_time, '%M') AS click_minute, ad_id, count(*) AS click_count
FROM genuine_clicks GROUP BY ALL
