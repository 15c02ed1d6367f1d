WITH marked AS (
    SELECT user_id, ms, is_reply, ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) > 1800000 AS opens
    FROM first_deliveries WHERE user_id IS NOT NULL
)
SELECT user_id, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS n_posts, count(*) FILTER (is_reply) AS n_replies
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ms) AS burst FROM marked)
GROUP BY user_id, burst
