WITH lengths AS (
    SELECT min(ts)::DATE AS start_date, unnest(['visit_length', 'step_length']) AS measure,
        unnest([date_diff('second', min(ts), max(ts)), count(*)]) AS amount
    FROM usable GROUP BY session_id
),
buckets(measure, bucket, low) AS (
    VALUES ('visit_length', '1s_3s', 1), ('visit_length', '4s_6s', 4), ('visit_length', '7s_9s', 7),
        ('visit_length', '10s_30s', 10), ('visit_length', '30s_60s', 31),
        ('visit_length', '1m_3m', 61), ('visit_length', '3m_10m', 181),
        ('visit_length', '10m_30m', 601), ('visit_length', '30m', 1801),
        ('step_length', '1_3', 1), ('step_length', '4_6', 4), ('step_length', '7_9', 7),
        ('step_length', '10_30', 10), ('step_length', '30_60', 31), ('step_length', '60', 61)
)
SELECT start_date, lengths.measure, bucket, count(*) AS session_count
FROM lengths ASOF JOIN buckets ON lengths.measure = buckets.measure AND amount >= low
GROUP BY ALL
