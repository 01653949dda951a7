SELECT product_id, city_id, city_name, area, count(*) AS click_count, product_name, product_status
FROM placed_clicks JOIN catalogue USING (product_id) GROUP BY ALL
