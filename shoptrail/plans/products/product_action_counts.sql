SELECT product_id, product_name, product_status, count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
FROM catalogue LEFT JOIN (
    SELECT nullif(click_product_id, -1) AS product_id, 'click' AS kind FROM logged
    UNION ALL SELECT unnest(order_products), 'order' FROM logged
    UNION ALL SELECT unnest(pay_products), 'pay' FROM logged
) USING (product_id)
GROUP BY ALL
