SELECT log_partition, log_offset, logged_at, msg_value,
    row_number() OVER (PARTITION BY post_id ORDER BY arrival) = 1 AS first_doc,
    is_post AND row_number() OVER (PARTITION BY is_post, post_id, ms // 3600000 ORDER BY arrival DESC) = 1 AS last_wide
FROM log
WHERE is_document AND NOT is_reply
QUALIFY first_doc OR last_wide
