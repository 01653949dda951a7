WITH searches AS (SELECT session_id, ts, search_keyword AS keyword FROM usable WHERE keyword <> '')
SELECT keyword, search_count, session_count,
    coalesce(click_count, 0) AS click_count, coalesce(product_count, 0) AS product_count
FROM (
    SELECT keyword, count(*) AS search_count, count(DISTINCT session_id) AS session_count
    FROM searches GROUP BY keyword
)
LEFT JOIN (
    SELECT keyword, count(*) AS click_count, count(DISTINCT click_product_id) AS product_count
    FROM usable ASOF JOIN (
        SELECT session_id, ts, min(keyword) AS keyword FROM searches GROUP BY session_id, ts
    ) USING (session_id, ts)
    WHERE click_product_id <> -1 GROUP BY keyword
) USING (keyword)
