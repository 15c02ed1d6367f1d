SELECT
    to_timestamp(ms // 3600000 * 3600) AS hour_start,
    count(*) AS n_posts,
    count(*) FILTER (is_reply) AS n_replies,
    count(reposted_id) FILTER (NOT is_reply) AS n_reposts,
    count(DISTINCT user_id) AS n_authors,
    count(*) FILTER (epoch_us(logged_at) > (ms // 3600000 * 3600 + 4200) * 1000000) AS n_late
FROM first_deliveries
GROUP BY ALL
