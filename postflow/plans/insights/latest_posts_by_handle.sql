SELECT handle_key, row_number() OVER (PARTITION BY handle_key ORDER BY ms DESC, id DESC)::INT AS place,
    id, ms AS timestamp_ms, text
FROM (
    SELECT lower(tweet_handle) AS handle_key, id, ms, text FROM posts
    WHERE tweet_handle IS NOT NULL AND ms IS NOT NULL AND NOT is_reply
    QUALIFY row_number() OVER (PARTITION BY handle_key, id ORDER BY (ms, year, month, date, hour) DESC) = 1
)
QUALIFY place <= 20
