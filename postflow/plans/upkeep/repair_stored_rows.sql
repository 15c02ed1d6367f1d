SELECT * EXCLUDE (claim, old_key)
FROM (
    SELECT wide.* REPLACE (posts.favourite_count AS favourite_count, posts.retweet_count AS retweet_count),
        [posts.year, posts.month, posts.date, posts.hour, posts.id] AS old_key,
        CASE WHEN old_key = [wide.year, wide.month, wide.date, wide.hour, wide.id] THEN 1 ELSE 2 END AS claim
    FROM posts WHERE is_post AND NOT is_reply
    UNION ALL
    SELECT year, month, date, hour, id, id_str, created_at, tweet_handle, text, favourite_count, retweet_count,
        entities, "user", raw_tweet, NULL, 3
    FROM posts WHERE NOT is_post AND NOT is_reply
)
QUALIFY row_number() OVER (PARTITION BY year, month, date, hour, id ORDER BY claim, old_key DESC) = 1
