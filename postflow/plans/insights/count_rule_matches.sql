WITH tagged AS (
    SELECT posted_at, is_reply, list_distinct([
        v ->> '$' FOR v IN json_extract(j, '$.matching_rules[*].tag') IF json_type(v) = 'VARCHAR' AND (v ->> '$') <> ''
    ]) AS tags
    FROM first_deliveries
)
SELECT posted_at::DATE AS day, tag, count(*) AS n_posts, count(*) FILTER (is_reply) AS n_replies,
    count(*) FILTER (len(tags) <= 1) AS n_sole
FROM (SELECT *, unnest(CASE WHEN len(tags) > 0 THEN tags ELSE [''] END) AS tag FROM tagged)
GROUP BY ALL
