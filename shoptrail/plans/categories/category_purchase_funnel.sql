WITH journeys AS (
    SELECT category_id, min(ts) FILTER (kind = 'click') AS first_click,
        list(ts) FILTER (kind = 'order') AS orders, list(ts) FILTER (kind = 'pay') AS payments
    FROM category_events WHERE session_id <> '' AND ts IS NOT NULL GROUP BY session_id, category_id
),
ordered AS (
    SELECT *, list_min([t FOR t IN orders IF t >= first_click]) AS first_order FROM journeys
)
SELECT category_id, count(*) AS click_sessions, count(first_order) AS order_sessions,
    count(list_min([t FOR t IN payments IF t >= first_order])) AS pay_sessions,
    order_sessions / click_sessions AS order_rate,
    pay_sessions / nullif(order_sessions, 0) AS pay_rate
FROM ordered WHERE first_click IS NOT NULL GROUP BY category_id
