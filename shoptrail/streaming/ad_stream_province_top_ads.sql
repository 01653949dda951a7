SELECT click_date, province, ad_id,
    row_number() OVER (
        PARTITION BY click_date, province ORDER BY count(*) DESC, ad_id
    )::INT AS ad_rank,
    count(*) AS click_count
FROM genuine_clicks GROUP BY click_date, province, ad_id QUALIFY ad_rank <= 3
