WITH marked AS (
    SELECT user_id, screen_name, ms, post_id,
        screen_name IS DISTINCT FROM lag(screen_name) OVER (PARTITION BY user_id ORDER BY ms, post_id) AS opens
    FROM first_deliveries WHERE user_id IS NOT NULL
)
SELECT user_id, version, screen_name, min(ms) AS valid_from_ms,
    lead(min(ms)) OVER (PARTITION BY user_id ORDER BY version) AS valid_to_ms, count(*) AS n_posts
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ms, post_id)::INT AS version FROM marked)
GROUP BY user_id, version, screen_name
