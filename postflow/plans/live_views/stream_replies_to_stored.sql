SELECT parent._id, parent.tweet_handle, count(*) AS n_replies, count(DISTINCT user_id) AS n_repliers,
    min(ms) AS first_reply_ms, max(ms) AS last_reply_ms
FROM first_deliveries JOIN stored_docs AS parent ON parent._id = parent_id
GROUP BY ALL
