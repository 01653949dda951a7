SELECT concat_ws(' ', epoch_ms(click_time), province, city, user_id, ad_id) AS line,
    count(*) AS copies
FROM clicks GROUP BY ALL
