WITH flows AS (
    SELECT *, try_cast(split(params ->> 'targetPageFlow', ',') AS BIGINT[]) AS flow
    FROM tasks WHERE regexp_full_match(params ->> 'targetPageFlow', '[0-9]{1,18}(,[0-9]{1,18})+')
),
task_moves AS (
    SELECT task_id, page_id,
        lead(page_id) OVER (PARTITION BY task_id, session_id ORDER BY ts, page_id) AS next_page
    FROM usable JOIN flows ON action_date BETWEEN start_date AND end_date
)
SELECT task_id, step::INT AS step, flow[step] AS from_page, flow[step + 1] AS to_page,
    count(*) FILTER (page_id = flow[step] AND next_page = flow[step + 1]) AS transition_count,
    count(*) FILTER (
        if(step = 1, page_id = flow[1], page_id = flow[step - 1] AND next_page = flow[step])
    ) AS base_count,
    transition_count / nullif(base_count, 0) AS rate
FROM (SELECT task_id, flow, unnest(range(1, len(flow))) AS step FROM flows) steps
LEFT JOIN task_moves USING (task_id)
GROUP BY task_id, flow, steps.step
