WITH uses AS (
    SELECT DISTINCT post_id, ms // 900000 AS quarter, lower(v ->> '$') AS tag
    FROM (SELECT *, unnest(json_extract(j, '$.entities.hashtags[*].text')) AS v FROM first_deliveries WHERE NOT is_reply)
    WHERE json_type(v) = 'VARCHAR' AND tag <> ''
),
counts AS (SELECT quarter - back AS start, tag, count(*) AS n FROM uses, range(4) AS steps (back) GROUP BY ALL)
SELECT to_timestamp(later.start * 900) AS window_start, later.tag, later.n AS n_posts, coalesce(earlier.n, 0) AS n_before
FROM counts AS later LEFT JOIN counts AS earlier ON earlier.tag = later.tag AND earlier.start = later.start - 4
WHERE n_posts >= 3 AND n_posts >= 2 * n_before
