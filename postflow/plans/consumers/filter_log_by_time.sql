SELECT log_partition, log_offset, ms AS timestamp_ms, msg_value FROM log
WHERE contains(msg_value, 'timestamp_ms') AND ms > 1478716200000 AND ms < 1479282255000
