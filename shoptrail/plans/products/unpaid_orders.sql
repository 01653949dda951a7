SELECT session_id, order_time, product_id, user_id,
    min(pay_time) FILTER (pay_time >= order_time) AS late_pay_time
FROM (SELECT session_id, ts AS order_time, unnest(order_products) AS product_id FROM usable)
JOIN (SELECT session_id, min(account) AS user_id FROM usable GROUP BY session_id) USING (session_id)
LEFT JOIN (
    SELECT session_id, ts AS pay_time, unnest(pay_products) AS product_id FROM usable
) USING (session_id, product_id)
GROUP BY ALL
HAVING late_pay_time IS NULL OR late_pay_time > order_time + INTERVAL 1800 SECOND
