SELECT time_bucket(INTERVAL 10 MINUTE, click_time) - to_minutes(back) AS window_start, ad_id,
    count(*) AS click_count, count(DISTINCT user_id) AS user_count
FROM (SELECT *, unnest(range(0, 60, 10)) AS back FROM genuine_clicks)
GROUP BY ALL
