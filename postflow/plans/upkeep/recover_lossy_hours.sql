WITH wanted AS (SELECT * FROM last_rows WHERE id NOT IN (SELECT deleted_id FROM log WHERE deleted_id IS NOT NULL)),
lossy AS (
    SELECT year, month, date, hour
    FROM wanted LEFT JOIN stored_posts AS kept USING (year, month, date, hour, id)
    GROUP BY ALL
    HAVING count(*) FILTER (kept.id IS NULL) * 10 > count(*)
)
SELECT year, month, date, hour, id, tweet_handle, raw_tweet
FROM wanted
SEMI JOIN lossy USING (year, month, date, hour)
ANTI JOIN stored_posts USING (year, month, date, hour, id)
