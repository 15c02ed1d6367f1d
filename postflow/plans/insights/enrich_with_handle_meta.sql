SELECT _id, stored_docs.tweet_handle, meta_id, category, region
FROM stored_docs LEFT JOIN handle_meta ON lower(stored_docs.tweet_handle) = lower(handle_meta.tweet_handle)
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updated_at DESC NULLS LAST, meta_id DESC) = 1
