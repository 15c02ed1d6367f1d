SELECT
    coalesce(_id, stored_posts.id) AS id,
    CASE WHEN count(hour) = 0 THEN 'docs_only' WHEN count(_id) = 0 THEN 'wide_only' ELSE 'differs' END AS status,
    count(hour) AS n_wide_rows
FROM stored_docs FULL JOIN stored_posts ON _id = stored_posts.id
GROUP BY 1
HAVING count(*) FILTER (doc = raw_tweet) = 0
