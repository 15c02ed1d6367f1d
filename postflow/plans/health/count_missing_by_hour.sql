SELECT year, month, date, hour,
    count(*) AS n_logged,
    count(*) FILTER (kept.id IS NULL) AS n_missing,
    count(*) FILTER (kept.id IS NOT NULL AND kept.raw_tweet IS DISTINCT FROM sent.raw_tweet) AS n_stale,
    count(*) FILTER (kept.raw_tweet = sent.raw_tweet) AS n_current
FROM last_rows AS sent LEFT JOIN stored_posts AS kept USING (year, month, date, hour, id)
GROUP BY ALL
