SELECT year, month, date, ms AS "timestamp", id, id_str, created_at, tweet_handle, text,
    0::SMALLINT AS favourite_count, 0::SMALLINT AS retweet_count, entities, "user", raw_tweet
FROM posts
WHERE ms IS NOT NULL AND NOT is_reply
QUALIFY row_number() OVER (PARTITION BY year, month, date, ms, id ORDER BY hour DESC) = 1
