SELECT kind, missing_id, count(*) AS action_count,
    min(action_date) AS first_date, max(action_date) AS last_date
FROM (
    SELECT 'user' AS kind, user_id AS missing_id, action_date
    FROM user_visit_action ANTI JOIN user_info USING (user_id)
    UNION ALL
    SELECT 'product', click_product_id, action_date
    FROM user_visit_action ANTI JOIN product_info ON click_product_id = product_id
    UNION ALL
    SELECT 'city', city_id, action_date FROM user_visit_action ANTI JOIN city_area USING (city_id)
)
WHERE missing_id <> -1 GROUP BY kind, missing_id
