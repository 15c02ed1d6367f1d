SELECT year, month, date, hour, id,
    greatest(favourite_count, CASE WHEN favourites > 32767 THEN 32767 ELSE favourites END)::SMALLINT AS favourite_count,
    greatest(retweet_count, CASE WHEN retweets > 32767 THEN 32767 ELSE retweets END)::SMALLINT AS retweet_count
FROM stored_posts
LEFT JOIN (
    SELECT reposted_id, max(reposted_favourites) AS favourites, max(reposted_retweets) AS retweets FROM log GROUP BY ALL
) ON reposted_id = id
