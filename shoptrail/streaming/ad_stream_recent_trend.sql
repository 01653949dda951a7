SELECT date_trunc('minute', click_time) AS minute_start, ad_id, count(*) AS click_count
FROM genuine_clicks
WHERE date_diff('minute', click_time, (SELECT max(click_time) FROM genuine_clicks)) < 60
GROUP BY ALL
