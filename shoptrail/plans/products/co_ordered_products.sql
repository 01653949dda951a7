WITH baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, list_distinct(order_products) AS products
    FROM logged WHERE len(order_products) > 0
),
items AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS orders
    FROM (SELECT basket, unnest(products) AS product FROM baskets)
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
    count(*) / a.orders AS confidence_a_b, count(*) / b.orders AS confidence_b_a,
    count(*) * (SELECT count(*) FROM baskets) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders HAVING count(*) >= 3
