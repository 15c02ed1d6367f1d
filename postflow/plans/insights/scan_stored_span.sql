SELECT year, month, date, hour, id, ms AS timestamp_ms, tweet_handle, text FROM posts
WHERE year = 2016
    AND (month = 10 AND [date, hour] >= [31, 20] OR month = 11 AND [date, hour] <= [2, 12])
    AND ms > 1477945800000 AND ms < 1478088900000
