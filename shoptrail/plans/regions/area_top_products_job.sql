SELECT area, product_id, area_level,
    rank() OVER (PARTITION BY area ORDER BY count(*) DESC)::INT AS product_rank,
    array_to_string(list_sort(list(DISTINCT city_id || ':' || city_name)), ',') AS city_infos,
    count(*) AS click_count, product_name, product_status
FROM placed_clicks JOIN catalogue USING (product_id)
GROUP BY area, product_id, area_level, product_name, product_status
QUALIFY product_rank <= 3
