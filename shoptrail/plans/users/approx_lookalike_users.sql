WITH seen AS (
    SELECT user_id, click_product_id, count(*) OVER (PARTITION BY user_id) AS products
    FROM logged WHERE user_id <> -1 AND click_product_id <> -1 GROUP BY user_id, click_product_id
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_products,
    count(*) / (a.products + b.products - count(*)) AS similarity
FROM seen a JOIN seen b ON a.click_product_id = b.click_product_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.products, b.products
HAVING shared_products >= 5 AND similarity >= 0.5
