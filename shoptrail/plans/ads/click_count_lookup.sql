SELECT DISTINCT click_date, user_id, ad_id, coalesce(click_count, 0) AS stored_count,
    click_count IS NOT NULL AS is_stored
FROM clicks LEFT JOIN ad_user_click_count USING (click_date, user_id, ad_id)
