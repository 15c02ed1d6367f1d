SELECT post_id AS _id, count(*) OVER (PARTITION BY post_id) AS n_deliveries, log_partition, log_offset, logged_at
FROM log
WHERE is_document AND NOT is_reply AND post_id NOT IN (SELECT _id FROM stored_docs)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY arrival) = 1
