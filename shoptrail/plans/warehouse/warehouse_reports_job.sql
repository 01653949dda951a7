WITH loaded AS (
    SELECT * FROM usable
    WHERE in_range AND regexp_full_match(action_date, '\d{4}-\d\d-\d\d')
        AND try_cast(action_date AS DATE) IS NOT NULL
), members AS (
    SELECT session_id, min(ts) AS start_time FROM loaded GROUP BY session_id
    HAVING min(account) IN (SELECT user_id FROM user_info WHERE age BETWEEN 20 AND 50)
), hours AS (
    SELECT start_time::DATE AS start_date, hour(start_time) AS start_hour, count(*) AS sessions
    FROM members GROUP BY ALL
), quotas AS (
    SELECT start_date, start_hour, least(
        sessions,
        sessions * (SELECT 1000 // greatest(count(DISTINCT start_date), 1) FROM hours)
            // sum(sessions) OVER (PARTITION BY start_date)
    ) AS quota
    FROM hours
), mentions AS (
    SELECT * FROM (
        SELECT session_id, click_category_id AS category_id, 'click' AS kind
        FROM loaded WHERE click_category_id <> -1
        UNION ALL SELECT session_id, unnest(order_categories), 'order' FROM loaded
        UNION ALL SELECT session_id, unnest(pay_categories), 'pay' FROM loaded
    ) SEMI JOIN members USING (session_id)
), leaders AS (
    SELECT category_id, count(*) FILTER (kind = 'click') AS click_count,
        count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
    FROM mentions GROUP BY category_id
    ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10
), busiest AS (
    SELECT category_id, session_id, count(*) AS session_clicks
    FROM mentions SEMI JOIN leaders USING (category_id) WHERE kind = 'click'
    GROUP BY category_id, session_id
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, session_id) <= 10
), rates AS (
    SELECT step, count(*) FILTER (page_id = step AND next_page = step + 1) / nullif(
        count(*) FILTER (if(step = 1, page_id = 1, page_id = step - 1 AND next_page = step)), 0
    ) AS rate
    FROM range(1, 7) steps(step) LEFT JOIN (
        SELECT page_id,
            lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS next_page
        FROM loaded
    ) ON page_id IN (step - 1, step)
    GROUP BY step
), areas AS (
    SELECT area, product_id, count(*) AS click_count
    FROM loaded JOIN city_area USING (city_id) JOIN product_info ON click_product_id = product_id
    WHERE click_product_id <> -1 GROUP BY area, product_id
    QUALIFY rank() OVER (PARTITION BY area ORDER BY count(*) DESC) <= 3
)
SELECT 'ratio' AS report, 'all' AS subject, 'sessions' AS item, count(*)::DOUBLE AS value
FROM members
UNION ALL SELECT 'sample', start_date::TEXT, start_hour::TEXT, quota FROM quotas WHERE quota > 0
UNION ALL SELECT 'category', category_id::TEXT, unnest(['click', 'order', 'pay']),
    unnest([click_count, order_count, pay_count]) FROM leaders
UNION ALL SELECT 'session', category_id::TEXT, session_id, session_clicks FROM busiest
UNION ALL SELECT 'conversion', step::TEXT, (step + 1)::TEXT, rate FROM rates
UNION ALL SELECT 'area', area, product_id::TEXT, click_count FROM areas
