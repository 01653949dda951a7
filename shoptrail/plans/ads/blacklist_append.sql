SELECT DISTINCT user_id, false AS is_new FROM ad_blacklist
UNION
SELECT user_id, true FROM genuine_clicks GROUP BY click_date, user_id, ad_id HAVING count(*) >= 10
