SELECT click_date, province, ad_id,
    row_number() OVER (
        PARTITION BY click_date, province ORDER BY sum(n) DESC, ad_id
    )::INT AS ad_rank,
    sum(n)::BIGINT AS click_count
FROM (
    SELECT click_date, province, ad_id, 1 AS n FROM clicks
    UNION ALL
    SELECT click_date, province, ad_id, click_count
    FROM ad_stat ANTI JOIN clicks USING (click_date, province)
)
GROUP BY click_date, province, ad_id QUALIFY ad_rank <= 3
