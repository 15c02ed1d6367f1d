SELECT line, n_received, coalesce(n_logged, 0) AS n_logged, first_received_at
FROM (SELECT line, count(*) AS n_received, min(received_at) AS first_received_at FROM feed_lines GROUP BY line)
LEFT JOIN (SELECT msg_value AS line, count(*) AS n_logged FROM topic_log GROUP BY ALL) USING (line)
WHERE line <> '' AND n_received > coalesce(n_logged, 0)
