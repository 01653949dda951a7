SELECT *, click_count / sum(click_count) OVER (PARTITION BY ad_id) AS click_share
FROM (
    SELECT ad_id,
        CASE WHEN age IS NULL THEN 'unknown' WHEN age < 20 THEN 'under_20'
            WHEN age > 50 THEN 'over_50' ELSE '20_to_50' END AS age_band,
        if(sex IN ('male', 'female'), sex, 'unknown') AS sex,
        count(*) AS click_count, count(DISTINCT user_id) AS user_count
    FROM genuine_clicks LEFT JOIN user_info USING (user_id) GROUP BY ALL
)
