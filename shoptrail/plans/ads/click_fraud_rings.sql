WITH RECURSIVE members AS (
    SELECT ad_id, date_trunc('minute', click_time) AS minute_start, user_id
    FROM clicks GROUP BY ALL HAVING count(*) >= 3
),
links AS MATERIALIZED (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM members a JOIN members b USING (ad_id, minute_start)
),
reach(user_id, origin) AS (
    SELECT user_id, user_id FROM links GROUP BY user_id HAVING user_id = min(other)
    UNION
    SELECT other, origin FROM reach JOIN links USING (user_id) WHERE origin < other
)
SELECT user_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size,
    user_id IN (FROM ad_blacklist) AS is_blacklisted
FROM (SELECT user_id, min(origin) AS ring_id FROM reach GROUP BY user_id)
QUALIFY ring_size > 1
