SELECT year, month, date, hour, id, tweet_handle, raw_tweet, logged_at
FROM logged_rows
ANTI JOIN stored_posts USING (year, month, date, hour, id)
ANTI JOIN job_runs ON job = 'persist' AND started_at <= logged_at AND (stopped_at IS NULL OR logged_at < stopped_at)
QUALIFY row_number() OVER (PARTITION BY year, month, date, hour, id ORDER BY arrival DESC) = 1
