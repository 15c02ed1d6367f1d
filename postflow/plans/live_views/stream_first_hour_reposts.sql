SELECT original.post_id AS id, original.ms AS timestamp_ms, count(repost.ms) AS n_reposts,
    min(repost.ms - original.ms) AS first_delay_ms
FROM first_deliveries AS original
LEFT JOIN first_deliveries AS repost
    ON repost.reposted_id = original.post_id AND repost.ms BETWEEN original.ms AND original.ms + 3600000
WHERE NOT original.is_reply AND original.reposted_id IS NULL
GROUP BY original.post_id, original.ms
