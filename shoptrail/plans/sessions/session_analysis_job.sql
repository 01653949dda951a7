SELECT category_id, session_id, category_rank, click_count, order_count, pay_count,
    row_number() OVER (
        PARTITION BY category_id ORDER BY session_clicks DESC, session_id
    )::INT AS session_rank,
    session_clicks
FROM segment_leaders JOIN (
    SELECT click_category_id AS category_id, session_id, count(*) AS session_clicks
    FROM usable SEMI JOIN segment USING (session_id) WHERE in_range GROUP BY ALL
) USING (category_id)
QUALIFY session_rank <= 10
