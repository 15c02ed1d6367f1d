SELECT year, month, date,
    count(*) AS n_source,
    count(*) FILTER (fate = 'reply') AS n_replies,
    count(*) FILTER (fate = 'unusable') AS n_unusable,
    count(*) FILTER (fate = 'merged') AS n_merged,
    count(*) FILTER (fate = 'written') AS n_written,
    count(*) FILTER (fate = 'written' AND (favourite_count <> 0 OR retweet_count <> 0)) AS n_counts_reset
FROM (
    SELECT *, CASE
        WHEN is_reply THEN 'reply'
        WHEN ms IS NULL THEN 'unusable'
        WHEN hour = max(hour) OVER (PARTITION BY year, month, date, ms, id, is_reply) THEN 'written'
        ELSE 'merged'
    END AS fate
    FROM posts
)
GROUP BY ALL
