WITH seen AS (
    SELECT session_id, click_product_id AS product,
        count(*) OVER (PARTITION BY click_product_id) AS sessions
    FROM logged WHERE session_id <> '' AND click_product_id <> -1
    GROUP BY session_id, click_product_id
)
SELECT product_id, similar_id,
    row_number() OVER (
        PARTITION BY product_id ORDER BY similarity DESC, similar_id
    )::INT AS similar_rank,
    shared_sessions, similarity
FROM (
    SELECT a.product AS product_id, b.product AS similar_id, count(*) AS shared_sessions,
        count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM seen a JOIN seen b ON a.session_id = b.session_id AND a.product <> b.product
    GROUP BY a.product, b.product, a.sessions, b.sessions HAVING count(*) >= 2
)
QUALIFY similar_rank <= 5
