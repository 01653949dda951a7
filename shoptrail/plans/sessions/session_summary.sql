SELECT summaries.*, age, professional, city, sex
FROM (
    SELECT session_id, min(account) AS user_id, min(ts) AS start_time,
        date_diff('second', min(ts), max(ts)) AS visit_length, count(*) AS step_length,
        coalesce(array_to_string(
            list_sort(list(DISTINCT search_keyword) FILTER (search_keyword <> '')), ','
        ), '') AS search_keywords,
        coalesce(array_to_string(
            list_sort(list(DISTINCT click_category_id) FILTER (click_category_id <> -1)), ','
        ), '') AS click_category_ids
    FROM usable WHERE in_range GROUP BY session_id
) summaries
JOIN user_info USING (user_id)
