WITH accounts AS (SELECT user_id FROM ad_blacklist WHERE user_id <> -1),
their_sessions AS (
    SELECT session_id FROM user_visit_action SEMI JOIN accounts USING (user_id)
    WHERE session_id <> ''
), judged AS (
    SELECT 'user_info' AS table_name, 'all' AS day_text, user_id IN (FROM accounts) AS goes
    FROM user_info
    UNION ALL SELECT 'ad_user_click_count', click_date, user_id IN (FROM accounts)
    FROM ad_user_click_count
    UNION ALL SELECT 'user_visit_action', action_date,
        user_id IN (FROM accounts) OR user_id = -1 AND session_id IN (FROM their_sessions)
    FROM user_visit_action
    UNION ALL SELECT 'ad_click_log', strftime(arrived_at, '%Y-%m-%d'),
        regexp_full_match(field, '[0-9]{1,18}') AND try_cast(field AS BIGINT) IN (FROM accounts)
    FROM (SELECT arrived_at, split(replace(line, chr(9), ' '), ' ')[4] AS field FROM ad_click_log)
)
SELECT table_name, day_text, count(*) FILTER (goes IS NOT TRUE) AS kept_rows,
    count(*) FILTER (goes) AS removed_rows
FROM judged GROUP BY ALL
