SELECT log_partition, log_offset, CASE WHEN is_reply THEN 'reply' WHEN is_object THEN 'kept' ELSE 'broken' END AS route,
    msg_value, parent_id
FROM log
