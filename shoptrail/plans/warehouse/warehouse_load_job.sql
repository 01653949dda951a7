SELECT CASE WHEN regexp_full_match(action_date, '\d{4}-\d\d-\d\d')
        THEN try_cast(action_date AS DATE) END AS action_date,
    account AS user_id, session_id, page_id, ts AS action_time,
    nullif(search_keyword, '') AS search_keyword,
    nullif(click_category_id, -1) AS click_category_id,
    nullif(click_product_id, -1) AS click_product_id,
    nullif(array_to_string(order_categories, ','), '') AS order_category_ids,
    nullif(array_to_string(order_products, ','), '') AS order_product_ids,
    nullif(array_to_string(pay_categories, ','), '') AS pay_category_ids,
    nullif(array_to_string(pay_products, ','), '') AS pay_product_ids,
    nullif(city_id, -1) AS city_id
FROM usable
