SELECT area, product_id, area_level, count(*) AS click_count,
    array_to_string(list_sort(list(DISTINCT city_id || ':' || city_name)), ',') AS city_infos
FROM placed_clicks GROUP BY ALL
