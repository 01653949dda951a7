SELECT action_date, count(*) AS row_count,
    count(*) FILTER (coalesce(session_id, '') = '') AS no_session,
    count(*) FILTER (ts IS NULL) AS bad_time,
    count(*) FILTER (session_id <> '' AND ts IS NOT NULL) AS usable_rows,
    count(*) FILTER (strftime(ts, '%Y-%m-%d') < action_date) AS late_rows,
    count(*) FILTER (len([
        x FOR x IN split(concat_ws(
            ',', order_category_ids, order_product_ids, pay_category_ids, pay_product_ids
        ), ',') IF NOT regexp_full_match(x, '[0-9]{0,18}')
    ]) > 0) AS bad_list,
    count(*) FILTER (user_id = -1) AS guest_rows,
    count(*) - count(DISTINCT logged) AS repeated_rows
FROM logged GROUP BY action_date
