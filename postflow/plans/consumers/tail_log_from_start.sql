SELECT log_partition, log_offset, msg_key, msg_value FROM topic_log
QUALIFY log_offset >= min(log_offset) FILTER (logged_at >= '2016-11-16 07:44:15+00') OVER (PARTITION BY log_partition)
