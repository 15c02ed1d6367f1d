SELECT
    post_id AS id,
    first(line ORDER BY received_at, line_id) AS doc,
    count(DISTINCT ms // 3600000) FILTER (is_post) AS n_wide_rows,
    last(line ORDER BY ms // 3600000, received_at, line_id) FILTER (is_post) AS raw_tweet
FROM feed
WHERE is_document AND NOT is_reply
GROUP BY post_id
