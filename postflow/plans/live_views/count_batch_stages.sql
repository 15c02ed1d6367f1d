SELECT
    to_timestamp(floor(epoch(logged_at) / 10) * 10) AS batch_start,
    count(*) AS n_records,
    count(*) FILTER (contains(msg_value, 'timestamp_ms') AND ms > 1478716200000 AND ms < 1479282255000) AS n_in_range,
    count(*) FILTER (is_object AND NOT is_reply) AS n_non_replies
FROM log
GROUP BY ALL
