-- The views of the raw tables that the jobs' defining SQL is written against (DuckDB dialect).
WITH logged AS (
    SELECT *,
        CASE WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d ([01]?\d|2[0-3]):\d\d:\d\d')
            AND action_time NOT LIKE '0000%'
            THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts,
        nullif(user_id, -1) AS account,
        [x::BIGINT FOR x IN split(order_category_ids, ',') IF regexp_full_match(x, '[0-9]{1,18}')]
            AS order_categories,
        [x::BIGINT FOR x IN split(order_product_ids, ',') IF regexp_full_match(x, '[0-9]{1,18}')]
            AS order_products,
        [x::BIGINT FOR x IN split(pay_category_ids, ',') IF regexp_full_match(x, '[0-9]{1,18}')]
            AS pay_categories,
        [x::BIGINT FOR x IN split(pay_product_ids, ',') IF regexp_full_match(x, '[0-9]{1,18}')]
            AS pay_products,
        action_date BETWEEN '2020-10-01' AND '2020-12-30' AS in_range
    FROM user_visit_action
),
usable AS (SELECT * FROM logged WHERE session_id <> '' AND ts IS NOT NULL),
category_events AS (
    SELECT *, click_category_id AS category_id, 'click' AS kind
    FROM logged WHERE click_category_id <> -1
    UNION ALL SELECT *, unnest(order_categories), 'order' FROM logged
    UNION ALL SELECT *, unnest(pay_categories), 'pay' FROM logged
),
segment AS (
    SELECT session_id, min(ts) AS start_time, count(*) AS step_length,
        date_diff('second', min(ts), max(ts)) AS visit_length
    FROM usable WHERE in_range GROUP BY session_id
    HAVING min(account) IN (SELECT user_id FROM user_info WHERE age BETWEEN 20 AND 50)
),
segment_leaders AS (
    SELECT category_id,
        row_number() OVER (
            ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
        )::INT AS category_rank,
        click_count, order_count, pay_count
    FROM (
        SELECT category_id, count(*) FILTER (kind = 'click') AS click_count,
            count(*) FILTER (kind = 'order') AS order_count,
            count(*) FILTER (kind = 'pay') AS pay_count
        FROM category_events SEMI JOIN segment USING (session_id)
        WHERE in_range AND ts IS NOT NULL GROUP BY category_id
    )
    QUALIFY category_rank <= 10
),
moves AS (
    SELECT session_id, ts, page_id, lead(page_id) OVER views AS next_page,
        lead(ts) OVER views AS next_ts, row_number() OVER views AS view_no
    FROM usable WINDOW views AS (PARTITION BY session_id ORDER BY ts, page_id)
),
moves_in_range AS (
    SELECT session_id, page_id, city_id, lead(page_id) OVER views AS next_page,
        row_number() OVER views AS view_no
    FROM usable WHERE in_range
    WINDOW views AS (PARTITION BY session_id ORDER BY ts, page_id, city_id)
),
catalogue AS (
    SELECT product_id, product_name,
        CASE WHEN NOT json_valid(extend_info) THEN 'Third Party'
            WHEN (extend_info ->> '$.product_status') = '1' THEN 'Self'
            ELSE 'Third Party' END AS product_status
    FROM product_info
),
placed_clicks AS (
    SELECT action_date, account, click_product_id AS product_id, city_id, city_name, area,
        CASE WHEN area IN ('华北', '华东') THEN 'A' WHEN area IN ('华南', '华中') THEN 'B'
            WHEN area IN ('西北', '西南') THEN 'C' ELSE 'D' END AS area_level
    FROM logged JOIN city_area USING (city_id) WHERE in_range AND click_product_id <> -1
),
tasks AS (
    SELECT task_id, params, params ->> 'startDate' AS start_date, params ->> 'endDate' AS end_date
    FROM (SELECT *, if(json_valid(task_params), task_params, NULL) AS params FROM analysis_task)
    WHERE start_date <> '' AND end_date <> ''
),
task_filters AS (
    SELECT task_id, start_date, end_date,
        try_cast(params ->> 'startAge' AS INT) AS min_age,
        try_cast(params ->> 'endAge' AS INT) AS max_age,
        nullif(params ->> 'sex', '') AS wanted_sex,
        nullif([x FOR x IN split(params ->> 'professionals', ',') IF x <> ''], []) AS professionals,
        nullif([x FOR x IN split(params ->> 'cities', ',') IF x <> ''], []) AS cities,
        nullif([x FOR x IN split(params ->> 'keywords', ',') IF x <> ''], []) AS keywords,
        nullif([x FOR x IN split(params ->> 'categoryIds', ',') IF x <> ''], []) AS category_ids
    FROM tasks
),
task_sessions AS (
    SELECT task_id, session_id, user_id, step_length
    FROM (
        SELECT task_id, session_id, min(account) AS user_id, count(*) AS step_length
        FROM usable JOIN task_filters ON action_date BETWEEN start_date AND end_date
        GROUP BY task_id, session_id
        HAVING bool_or(keywords IS NULL OR list_contains(keywords, search_keyword))
            AND bool_or(category_ids IS NULL
                OR list_contains(category_ids, nullif(click_category_id, -1)::TEXT))
    )
    JOIN user_info USING (user_id) JOIN task_filters USING (task_id)
    WHERE (min_age IS NULL OR age >= min_age) AND (max_age IS NULL OR age <= max_age)
        AND (wanted_sex IS NULL OR sex = wanted_sex)
        AND (professionals IS NULL OR list_contains(professionals, professional))
        AND (cities IS NULL OR list_contains(cities, city))
),
clicks AS (
    SELECT message_id, arrived_at, epoch_ms(fields[1]::BIGINT) AS click_time,
        fields[2] AS province, fields[3] AS city,
        fields[4]::BIGINT AS user_id, fields[5]::BIGINT AS ad_id,
        strftime(click_time, '%Y-%m-%d') AS click_date,
        time_bucket(INTERVAL 5 SECOND, arrived_at) AS slot
    FROM (
        SELECT *,
            CASE WHEN regexp_full_match(line, '[0-9]{1,13} [^ ]+ [^ ]+ [0-9]{1,18} [0-9]{1,18}')
                THEN split(line, ' ') END AS fields
        FROM ad_click_log
    )
    WHERE fields IS NOT NULL
),
genuine_clicks AS (SELECT * FROM clicks ANTI JOIN ad_blacklist USING (user_id)),
listings AS (
    SELECT user_id, min(slot) AS listed_at
    FROM (
        SELECT user_id, slot, coalesce(click_count, 0)
            + count(*) OVER (PARTITION BY click_date, user_id, ad_id ORDER BY slot) AS total
        FROM genuine_clicks LEFT JOIN ad_user_click_count USING (click_date, user_id, ad_id)
    )
    WHERE total >= 10 GROUP BY user_id
),
policed_clicks AS (
    SELECT * FROM genuine_clicks LEFT JOIN listings USING (user_id)
    WHERE listed_at IS NULL OR slot <= listed_at
)
