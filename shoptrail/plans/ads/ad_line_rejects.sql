SELECT message_id,
    CASE WHEN coalesce(line, '') = '' THEN 'empty'
        WHEN len(fields) <> 5 THEN 'field_count'
        WHEN list_contains(fields, '') THEN 'empty_field'
        WHEN NOT regexp_full_match(fields[1], '[0-9]{1,13}') THEN 'bad_time'
        WHEN NOT regexp_full_match(fields[4], '[0-9]{1,18}') THEN 'bad_user'
        WHEN NOT regexp_full_match(fields[5], '[0-9]{1,18}') THEN 'bad_ad' END AS reason,
    line
FROM (SELECT *, split(line, ' ') AS fields FROM ad_click_log)
WHERE reason IS NOT NULL
