SELECT year, month, date, ms AS "timestamp", id, tweet_handle, raw_tweet, origin
FROM (
    SELECT year, month, date, hour, ms, id, tweet_handle, raw_tweet, 'table' AS origin FROM posts
    WHERE ms IS NOT NULL AND NOT is_reply
    UNION ALL BY NAME
    SELECT *, 'log' AS origin FROM logged_rows WHERE logged_at >= '2016-11-19 12:00:00+00'
)
QUALIFY row_number() OVER (PARTITION BY year, month, date, ms, id ORDER BY origin, arrival DESC, hour DESC) = 1
