WITH arrivals AS (SELECT *, arrived_at::DATE AS arrival_date FROM clicks),
nights AS (
    SELECT user_id, min(arrival_date) AS listed_after
    FROM (
        SELECT user_id, arrival_date,
            count(*) OVER (PARTITION BY click_date, user_id, ad_id ORDER BY arrival_date) AS total
        FROM arrivals
    )
    WHERE total >= 10 GROUP BY user_id
), outcomes AS (
    SELECT arrival_date, ad_id, user_id,
        CASE WHEN user_id IN (SELECT user_id FROM ad_blacklist) THEN 'barred'
            WHEN arrival_date > listed_after THEN 'caught' ELSE 'kept' END AS outcome
    FROM arrivals LEFT JOIN nights USING (user_id)
)
SELECT arrival_date, ad_id, count(*) FILTER (outcome = 'kept') AS kept_clicks,
    count(*) FILTER (outcome = 'barred') AS barred_clicks,
    count(*) FILTER (outcome = 'caught') AS caught_clicks,
    count(DISTINCT user_id) FILTER (outcome = 'caught') AS caught_users
FROM outcomes GROUP BY ALL
