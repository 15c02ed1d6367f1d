SELECT
    post_id AS id,
    count(*) AS n_deliveries,
    count(DISTINCT msg_value) AS n_texts,
    count(DISTINCT log_partition) AS n_partitions,
    count(DISTINCT ms // 3600000) AS n_row_keys,
    min(logged_at) AS first_logged_at,
    max(logged_at) AS last_logged_at,
    first(msg_value ORDER BY arrival) <> last(msg_value ORDER BY arrival) AS ends_differ
FROM log
WHERE is_post
GROUP BY post_id
HAVING count(*) > 1
