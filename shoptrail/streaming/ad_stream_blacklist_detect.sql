SELECT user_id, listed_at FROM listings UNION SELECT user_id, NULL FROM ad_blacklist
