SELECT click_date, province, city, ad_id, count(*) AS click_count FROM genuine_clicks GROUP BY ALL
