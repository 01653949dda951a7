SELECT step::INT AS step, step AS from_page, step + 1 AS to_page,
    count(*) FILTER (page_id = step AND next_page = step + 1) AS transition_count,
    count(*) FILTER (
        if(step = 1, page_id = 1, page_id = step - 1 AND next_page = step)
    ) AS base_count,
    transition_count / nullif(base_count, 0) AS rate
FROM range(1, 7) steps(step) LEFT JOIN moves_in_range ON page_id IN (step - 1, step)
GROUP BY steps.step
