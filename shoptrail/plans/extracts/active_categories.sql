SELECT DISTINCT category_id
FROM category_events WHERE in_range AND session_id <> '' AND ts IS NOT NULL
