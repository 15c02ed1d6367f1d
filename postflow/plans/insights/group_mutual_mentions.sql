WITH RECURSIVE mentions AS MATERIALIZED (
    SELECT user_id, try_cast(other AS BIGINT) AS other
    FROM (
        SELECT user_id, unnest(json_extract_string(j, '$.entities.user_mentions[*].id')) AS other
        FROM first_deliveries WHERE reposted_id IS NULL
    )
    WHERE regexp_full_match(other, '[0-9]+')
),
links AS MATERIALIZED (FROM mentions WHERE user_id <> other INTERSECT SELECT other, user_id FROM mentions),
reached AS (
    SELECT user_id, user_id AS other FROM links
    UNION
    SELECT reached.user_id, links.other FROM reached JOIN links ON links.user_id = reached.other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
