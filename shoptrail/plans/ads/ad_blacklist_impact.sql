SELECT click_date, ad_id, count(*) FILTER (NOT is_listed) AS kept_clicks,
    count(*) FILTER (is_listed) AS dropped_clicks,
    count(DISTINCT user_id) FILTER (is_listed) AS dropped_users,
    dropped_clicks / count(*) AS dropped_share
FROM (SELECT *, user_id IN (FROM ad_blacklist) AS is_listed FROM clicks)
GROUP BY click_date, ad_id
