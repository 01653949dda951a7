WITH pauses AS (
    SELECT *, click_time - lag(click_time) OVER timeline > INTERVAL 30 SECOND AS after_pause
    FROM clicks WINDOW timeline AS (PARTITION BY user_id, ad_id ORDER BY click_time)
)
SELECT user_id, ad_id, min(click_time) AS first_click, max(click_time) AS last_click,
    count(*) AS click_count
FROM (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY user_id, ad_id ORDER BY click_time) AS run
    FROM pauses
)
GROUP BY user_id, ad_id, run HAVING count(*) >= 5
