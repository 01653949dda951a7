SELECT session_id, user_id, page_id, ts AS action_time, search_keyword,
    click_category_id, click_product_id,
    order_category_ids, order_product_ids, pay_category_ids, pay_product_ids
FROM usable SEMI JOIN segment USING (session_id)
WHERE in_range
QUALIFY bool_or(click_category_id IN (12, 49, 86)) OVER (PARTITION BY session_id)
