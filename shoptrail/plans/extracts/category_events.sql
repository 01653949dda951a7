SELECT session_id, account AS user_id, ts AS action_time, kind, category_id
FROM category_events WHERE session_id <> '' AND ts IS NOT NULL
