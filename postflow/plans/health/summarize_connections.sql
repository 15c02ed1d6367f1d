WITH noted AS (
    SELECT
        *,
        try_cast(regexp_extract(j ->> '$.limit.track', '^[0-9]+$') AS BIGINT) AS withheld,
        CASE WHEN json_type(j, '$.error.message') = 'VARCHAR' THEN j ->> '$.error.message' END AS error
    FROM parsed
    WHERE origin = 'feed'
)
SELECT
    connection_id,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at,
    count(*) AS n_lines,
    count(*) FILTER (coalesce(line, '') = '') AS n_keep_alives,
    count(*) FILTER (line <> '' AND NOT is_object) AS n_broken,
    count(*) FILTER (is_post) AS n_posts,
    count(deleted_id) AS n_deletes,
    coalesce(max(withheld), 0) AS n_withheld,
    count(*) FILTER (json_type(j, '$.warn.message') = 'VARCHAR') AS n_warnings,
    arg_max(error, line_id) AS last_error
FROM noted
GROUP BY connection_id
