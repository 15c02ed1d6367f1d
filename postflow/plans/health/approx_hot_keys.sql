SELECT kind, value, count(*) AS n_rows
FROM (
    SELECT 'handle' AS kind, lower(tweet_handle) AS value FROM stored_posts
    UNION ALL SELECT kind, term FROM stored_terms WHERE kind = 'hashtag'
    UNION ALL SELECT 'reposted_id', reposted_id::VARCHAR FROM posts
)
WHERE value IS NOT NULL
GROUP BY ALL
HAVING count(*) * 100 >= (SELECT count(*) FROM stored_posts)
