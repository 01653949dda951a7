WITH daily AS (
    SELECT *, rank() OVER (PARTITION BY action_day ORDER BY click_count DESC)::INT AS day_rank
    FROM (
        SELECT ts::DATE AS action_day, click_category_id AS category_id, count(*) AS click_count
        FROM usable WHERE click_category_id <> -1 GROUP BY ALL
    )
)
SELECT today.*, coalesce(yesterday.click_count, 0) AS previous_count,
    yesterday.day_rank AS previous_rank,
    (
        SELECT sum(click_count)::BIGINT FROM daily
        WHERE category_id = today.category_id AND today.action_day - action_day BETWEEN 0 AND 6
    ) AS week_count
FROM daily today LEFT JOIN daily yesterday
    ON yesterday.category_id = today.category_id AND yesterday.action_day = today.action_day - 1
