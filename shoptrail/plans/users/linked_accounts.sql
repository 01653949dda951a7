WITH RECURSIVE members AS (
    SELECT DISTINCT session_id, user_id FROM logged WHERE session_id <> '' AND user_id <> -1
),
links AS MATERIALIZED (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM members a JOIN members b USING (session_id)
),
reach(user_id, origin) AS (
    SELECT user_id, user_id FROM links GROUP BY user_id HAVING user_id = min(other)
    UNION
    SELECT other, origin FROM reach JOIN links USING (user_id) WHERE origin < other
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    count(*) FILTER (is_listed) OVER (PARTITION BY group_id) AS blacklisted_users
FROM (
    SELECT user_id, min(origin) AS group_id, user_id IN (FROM ad_blacklist) AS is_listed
    FROM reach GROUP BY user_id
)
