SELECT log_partition, log_offset, store,
    CASE
        WHEN msg_value IS NULL THEN 'null_value'
        WHEN NOT is_object THEN 'not_object'
        WHEN post_id IS NULL THEN 'bad_id'
        WHEN NOT is_document THEN 'bad_user'
        WHEN screen_name IS NULL THEN 'bad_handle'
        WHEN ms IS NULL THEN 'bad_time'
        WHEN strings[1] IS NULL THEN 'bad_created_at'
        ELSE 'bad_text'
    END AS reason,
    msg_value
FROM log, (VALUES ('docs'), ('wide')) AS stores (store)
WHERE NOT is_reply AND NOT CASE store WHEN 'docs' THEN is_document ELSE is_post END
