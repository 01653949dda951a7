WITH clickers AS (
    SELECT user_id, max(n) AS peak, sum(n) AS total, user_id IN (FROM ad_blacklist) AS is_listed
    FROM (SELECT user_id, count(*) AS n FROM clicks GROUP BY click_date, user_id, ad_id)
    GROUP BY user_id
)
SELECT click_limit, count(*) AS flagged_users,
    sum(total)::BIGINT AS flagged_clicks, count(*) FILTER (is_listed) AS listed_users,
    listed_users / flagged_users AS precision,
    listed_users / (SELECT nullif(count(*), 0) FROM clickers WHERE is_listed) AS recall
FROM clickers JOIN (SELECT DISTINCT peak FROM clickers) limits(click_limit) ON peak >= click_limit
GROUP BY limits.click_limit
