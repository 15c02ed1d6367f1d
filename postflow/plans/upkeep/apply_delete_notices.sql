SELECT * FROM (
    SELECT 'docs' AS store, _id AS id, 0::SMALLINT AS year, 0::SMALLINT AS month, 0::SMALLINT AS date,
        0::SMALLINT AS hour, tweet_handle
    FROM stored_docs
    UNION ALL
    SELECT 'wide', id, year, month, date, hour, tweet_handle FROM stored_posts
)
WHERE id NOT IN (SELECT deleted_id FROM log WHERE deleted_id IS NOT NULL)
