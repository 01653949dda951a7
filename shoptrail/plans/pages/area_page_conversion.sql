SELECT area, step::INT AS step,
    count(*) FILTER (page_id = step AND next_page = step + 1) AS transition_count,
    count(*) FILTER (
        if(step = 1, page_id = 1, page_id = step - 1 AND next_page = step)
    ) AS base_count,
    transition_count / nullif(base_count, 0) AS rate
FROM (
    SELECT *, unnest(range(1, 7)) AS step FROM moves_in_range JOIN city_area USING (city_id)
) steps
GROUP BY area, steps.step
