SELECT start_time::DATE AS start_date, hour(start_time)::INT AS start_hour,
    count(*) AS session_count
FROM (SELECT min(ts) AS start_time FROM usable GROUP BY session_id) GROUP BY ALL
