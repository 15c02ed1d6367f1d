SELECT 'docs' AS store, _id AS id, 0::SMALLINT AS year, 0::SMALLINT AS month, 0::SMALLINT AS date, 0::SMALLINT AS hour,
    tweet_handle, doc AS body
FROM (FROM stored_docs UNION ALL FROM first_documents ANTI JOIN stored_docs USING (_id))
UNION ALL
SELECT 'wide', id, year, month, date, hour, tweet_handle, raw_tweet
FROM (FROM last_rows UNION ALL FROM stored_posts ANTI JOIN last_rows USING (year, month, date, hour, id))
