SELECT session_id, category_id, count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
FROM category_events SEMI JOIN segment USING (session_id)
WHERE in_range AND ts IS NOT NULL GROUP BY ALL
