WITH RECURSIVE links AS MATERIALIZED (
    SELECT page_id, next_page FROM moves WHERE next_page IS NOT NULL GROUP BY page_id, next_page
    QUALIFY count(*) * 100 >= sum(count(*)) OVER (PARTITION BY page_id)
),
viewed AS MATERIALIZED (SELECT DISTINCT page_id FROM usable),
walks(page_id, depth, via_page) AS (
    SELECT 1::BIGINT, 0, NULL::BIGINT
    UNION
    SELECT next_page, depth + 1, page_id FROM walks JOIN links USING (page_id)
    WHERE depth < (SELECT count(*) FROM viewed)
)
SELECT page_id, depth, via_page FROM viewed LEFT JOIN walks USING (page_id)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY depth, via_page) = 1
