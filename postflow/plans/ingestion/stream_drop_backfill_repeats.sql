SELECT line_id, post_id AS id, line FROM feed
WHERE is_post
QUALIFY coalesce(
    epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY post_id ORDER BY received_at, line_id) > 300e6,
    true
)
UNION ALL
SELECT line_id, NULL, line FROM feed WHERE NOT is_post
