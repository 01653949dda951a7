SELECT click_date, province, city, ad_id, coalesce(incoming, click_count) AS click_count
FROM ad_stat FULL JOIN (
    SELECT click_date, province, city, ad_id, count(*) AS incoming FROM clicks GROUP BY ALL
) USING (click_date, province, city, ad_id)
