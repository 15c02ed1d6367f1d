SELECT 'docs' AS store, _id AS id, 0::SMALLINT AS year, 0::SMALLINT AS month, 0::SMALLINT AS date, 0::SMALLINT AS hour,
    CASE WHEN kept.doc IS NULL THEN 'inserted' ELSE 'kept' END AS action,
    coalesce(kept.doc, sent.doc) AS body
FROM logged_documents AS sent LEFT JOIN stored_docs AS kept USING (_id)
WHERE coalesce(epoch_us(logged_at) >= (SELECT epoch_us(stopped_at) - 10000000 FROM last_stop), true)
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY arrival) = 1
UNION ALL
SELECT 'wide', id, year, month, date, hour, CASE WHEN kept.id IS NULL THEN 'inserted' ELSE 'replaced' END, sent.raw_tweet
FROM logged_rows AS sent LEFT JOIN stored_posts AS kept USING (year, month, date, hour, id)
WHERE coalesce(epoch_us(logged_at) >= (SELECT epoch_us(stopped_at) - 10000000 FROM last_stop), true)
QUALIFY row_number() OVER (PARTITION BY year, month, date, hour, id ORDER BY arrival DESC) = 1
