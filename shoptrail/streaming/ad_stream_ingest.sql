SELECT message_id, arrived_at, click_time, province, city, user_id, ad_id FROM clicks
