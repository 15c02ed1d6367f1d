SELECT log_partition, log_offset, unnest(wide) FROM log WHERE is_post AND NOT is_reply
