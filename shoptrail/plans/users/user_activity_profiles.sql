SELECT user_info.user_id, count(DISTINCT session_id) AS session_count,
    count(DISTINCT ts::DATE) AS active_days, max(ts) AS last_time,
    count(*) FILTER (search_keyword <> '') AS search_count,
    count(*) FILTER (click_product_id <> -1) AS click_count,
    count(*) FILTER (len(order_products) > 0) AS order_count,
    count(*) FILTER (len(pay_products) > 0) AS pay_count,
    (
        SELECT click_category_id FROM usable
        WHERE account = user_info.user_id AND click_category_id <> -1
        GROUP BY click_category_id ORDER BY count(*) DESC, click_category_id LIMIT 1
    ) AS favourite_category
FROM user_info LEFT JOIN usable ON account = user_info.user_id
GROUP BY user_info.user_id
