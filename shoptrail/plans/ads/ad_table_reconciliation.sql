SELECT click_date, ad_id, coalesce(by_user, 0)::BIGINT AS clicks_by_user,
    coalesce(by_place, 0)::BIGINT AS clicks_by_place, clicks_by_user - clicks_by_place AS difference
FROM (SELECT click_date, ad_id, sum(click_count) AS by_user FROM ad_user_click_count GROUP BY ALL)
FULL JOIN (
    SELECT click_date, ad_id, sum(click_count) AS by_place FROM ad_stat GROUP BY ALL
) USING (click_date, ad_id)
WHERE difference <> 0
