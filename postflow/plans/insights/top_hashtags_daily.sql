SELECT year, month, date, row_number() OVER (PARTITION BY year, month, date ORDER BY n_posts DESC, tag)::INT AS place,
    tag, n_posts, n_handles
FROM (
    SELECT year, month, date, term AS tag, count(DISTINCT id) AS n_posts, count(DISTINCT lower(tweet_handle)) AS n_handles
    FROM stored_terms WHERE kind = 'hashtag' GROUP BY ALL
)
QUALIFY place <= 10
