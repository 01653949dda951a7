WITH active AS (
    SELECT DISTINCT user_id, ts::DATE AS active_day,
        min(ts::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM usable WHERE user_id <> -1
)
SELECT action_day, count(DISTINCT user_id) FILTER (active_day = action_day) AS users_1d,
    count(DISTINCT user_id) FILTER (active_day > action_day - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    count(DISTINCT user_id) FILTER (first_day = action_day) AS new_users
FROM (SELECT DISTINCT active_day AS action_day FROM active)
JOIN active ON active_day BETWEEN action_day - 27 AND action_day
GROUP BY action_day
