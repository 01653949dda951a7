SELECT grain, place, coalesce(product_status, 'all') AS product_status, count(*) AS click_count,
    count(DISTINCT product_id) AS product_count, count(DISTINCT account) AS user_count
FROM (
    SELECT *, unnest(['city', 'area', 'level', 'total']) AS grain,
        unnest([city_id::TEXT, area, area_level, 'all']) AS place
    FROM placed_clicks JOIN catalogue USING (product_id)
) cells
GROUP BY grain, place, ROLLUP (cells.product_status)
