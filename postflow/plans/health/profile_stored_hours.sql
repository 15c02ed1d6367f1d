SELECT year, month, date, hour,
    count(*) AS n_rows,
    sum(size)::BIGINT AS raw_bytes,
    max(size) AS max_raw_bytes,
    count(DISTINCT handle) AS n_handles,
    first(handle ORDER BY handle_rows DESC, handle) AS top_handle,
    max(handle_rows) AS top_rows
FROM (
    SELECT *, coalesce(strlen(raw_tweet), 0) AS size, lower(tweet_handle) AS handle,
        count(tweet_handle) OVER (PARTITION BY year, month, date, hour, lower(tweet_handle)) AS handle_rows
    FROM stored_posts
)
GROUP BY ALL
