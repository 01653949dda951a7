WITH credited AS (
    SELECT ad_id, count(*) AS orders, count(DISTINCT account) AS buyers
    FROM usable ASOF JOIN (
        SELECT user_id AS clicker, click_time, min(ad_id) AS ad_id FROM genuine_clicks GROUP BY ALL
    ) ON account = clicker AND ts >= click_time
    WHERE len(order_products) > 0 AND ts <= click_time + INTERVAL 24 HOUR GROUP BY ad_id
)
SELECT ad_id, click_count, coalesce(orders, 0) AS order_count, coalesce(buyers, 0) AS buyer_count,
    order_count / click_count AS orders_per_click
FROM (SELECT ad_id, count(*) AS click_count FROM genuine_clicks GROUP BY ad_id)
LEFT JOIN credited USING (ad_id)
