SELECT lower(tweet_handle) AS handle_key, ms AS "timestamp", id, id_str, created_at, tweet_handle, text,
    0::SMALLINT AS favourite_count, 0::SMALLINT AS retweet_count, entities, "user", raw_tweet
FROM posts
WHERE ms IS NOT NULL AND NOT is_reply AND tweet_handle IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(tweet_handle), ms, id ORDER BY (year, month, date, hour) DESC) = 1
