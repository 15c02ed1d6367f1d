WITH RECURSIVE nodes AS (
    SELECT arrival, logged_at, child.key AS path, child.value, child.type
    FROM (SELECT arrival, logged_at, j FROM log WHERE is_object), json_each(j) AS child
    UNION ALL
    SELECT arrival, logged_at, nodes.path || CASE nodes.type WHEN 'ARRAY' THEN '[]' ELSE '.' || child.key END,
        child.value, child.type
    FROM nodes, json_each(nodes.value) AS child
    WHERE nodes.type IN ('ARRAY', 'OBJECT')
)
SELECT
    path,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(DISTINCT arrival) AS n_records,
    min(logged_at) AS first_logged_at,
    max(logged_at) AS last_logged_at
FROM nodes
GROUP BY ALL
