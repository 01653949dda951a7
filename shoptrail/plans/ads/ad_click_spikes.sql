WITH minutes AS (
    SELECT ad_id, date_trunc('minute', click_time) AS minute_start, count(*) AS click_count,
        count(DISTINCT user_id) AS user_count
    FROM clicks GROUP BY ALL
)
SELECT ad_id, minute_start, click_count,
    count(*) FILTER (
        click_time >= minute_start - INTERVAL 1 HOUR AND click_time < minute_start
    ) AS previous_hour_clicks,
    user_count
FROM minutes JOIN clicks USING (ad_id)
WHERE click_count >= 10 GROUP BY ALL HAVING 12 * click_count > previous_hour_clicks
