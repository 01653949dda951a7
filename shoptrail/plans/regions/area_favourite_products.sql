WITH cells AS (
    SELECT area, product_id, count(*) AS click_count,
        sum(count(*)) OVER (PARTITION BY product_id)::DOUBLE
            * sum(count(*)) OVER (PARTITION BY area) / sum(count(*)) OVER () AS expected_clicks
    FROM placed_clicks GROUP BY area, product_id
)
SELECT area, product_id,
    row_number() OVER (
        PARTITION BY area
        ORDER BY (click_count - expected_clicks) / sqrt(expected_clicks) DESC, product_id
    )::INT AS product_rank,
    click_count, expected_clicks, click_count / expected_clicks AS lift
FROM cells WHERE click_count >= 5 AND click_count > expected_clicks
QUALIFY product_rank <= 3
