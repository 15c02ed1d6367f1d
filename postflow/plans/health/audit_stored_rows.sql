SELECT * FROM (
    SELECT year, month, date, hour, id, unnest([
        CASE WHEN n_with_id > 1 THEN 'repeated_id' END,
        CASE WHEN is_reply THEN 'reply' END,
        CASE WHEN NOT is_post THEN 'bad_raw' END,
        CASE WHEN is_post AND [year, month, date, hour, id] <> [wide.year, wide.month, wide.date, wide.hour, wide.id]
            THEN 'key' END,
        CASE WHEN is_post AND id_str IS DISTINCT FROM wide.id_str THEN 'id_str' END,
        CASE WHEN is_post AND created_at IS DISTINCT FROM wide.created_at THEN 'created_at' END,
        CASE WHEN is_post AND tweet_handle IS DISTINCT FROM wide.tweet_handle THEN 'tweet_handle' END,
        CASE WHEN is_post AND text IS DISTINCT FROM wide.text THEN 'text' END,
        CASE WHEN is_post AND normal[1] IS DISTINCT FROM normal[2] THEN 'entities' END,
        CASE WHEN is_post AND normal[3] IS DISTINCT FROM normal[4] THEN 'user' END
    ]) AS defect
    FROM (
        SELECT *, count(*) OVER (PARTITION BY id) AS n_with_id,
            [
                CASE WHEN json_valid(v) THEN json_normalize(v)::VARCHAR WHEN v IS NOT NULL THEN 'not JSON' END
                FOR v IN [entities, wide.entities, "user", wide."user"]
            ] AS normal
        FROM posts
    )
)
WHERE defect IS NOT NULL
