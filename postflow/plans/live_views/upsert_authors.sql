SELECT user_id, screen_name, location, followers_count, min(ms) OVER (PARTITION BY user_id) AS first_ms, ms AS last_ms
FROM log
WHERE is_post AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ms DESC, arrival DESC) = 1
