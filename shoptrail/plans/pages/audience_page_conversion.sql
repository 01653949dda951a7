WITH audiences AS (
    SELECT session_id,
        CASE WHEN age IS NULL THEN 'unknown' WHEN age < 20 THEN 'under_20'
            WHEN age > 50 THEN 'over_50' ELSE '20_to_50' END AS age_band,
        if(sex IN ('male', 'female'), sex, 'unknown') AS sex
    FROM (SELECT session_id, min(account) AS user_id FROM usable WHERE in_range GROUP BY session_id)
    LEFT JOIN user_info USING (user_id)
),
steps AS (
    SELECT *, unnest(range(1, 7))::INT AS step FROM moves_in_range JOIN audiences USING (session_id)
)
SELECT age_band, sex, step,
    count(*) FILTER (page_id = step AND next_page = step + 1) AS transition_count,
    count(*) FILTER (
        if(step = 1, page_id = 1, page_id = step - 1 AND next_page = step)
    ) AS base_count,
    transition_count / nullif(base_count, 0) AS rate
FROM steps GROUP BY age_band, sex, step
