SELECT message_id, clicks.user_id, ad_id, click_time, count(*) AS order_count,
    min(ts) AS first_order_time
FROM clicks JOIN usable
    ON account = clicks.user_id AND ts BETWEEN click_time AND click_time + INTERVAL 1 HOUR
WHERE len(order_products) > 0 GROUP BY ALL
