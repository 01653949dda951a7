SELECT click_date, user_id, ad_id, coalesce(click_count, 0) + coalesce(kept, 0) AS click_count
FROM ad_user_click_count FULL JOIN (
    SELECT click_date, user_id, ad_id, count(*) AS kept FROM policed_clicks GROUP BY ALL
) USING (click_date, user_id, ad_id)
