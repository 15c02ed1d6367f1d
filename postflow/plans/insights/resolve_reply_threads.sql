-- Threads are followed downward from their ends; a reply that is never reached lies in or behind a ring.
WITH RECURSIVE links AS MATERIALIZED (SELECT post_id AS id, parent_id, is_reply FROM first_deliveries),
reached AS (
    SELECT id, CASE WHEN is_reply = false THEN 'rooted' ELSE 'orphan' END AS status, id AS root_id, 0 AS depth
    FROM (SELECT id FROM links UNION SELECT parent_id FROM links) LEFT JOIN links USING (id)
    WHERE parent_id IS NULL
    UNION ALL
    SELECT links.id, status, root_id, depth + 1 FROM reached JOIN links ON links.parent_id = reached.id
)
SELECT id, coalesce(status, 'cycle') AS status, root_id, depth FROM links LEFT JOIN reached USING (id) WHERE is_reply
