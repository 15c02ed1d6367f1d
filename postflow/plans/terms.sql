-- Definitions shared by the DuckDB statements that cross-check the plans. Each table that holds JSON lines
-- appears again, as log, feed, posts and docs, with the typed fields of its line. The struct `wide` is the
-- wide row of a post, and `document` is the document of an object that has one.
WITH all_lines AS NOT MATERIALIZED (
    SELECT 'log' AS origin, msg_value AS body, (logged_at, log_partition, log_offset) AS arrival, * FROM topic_log
    UNION ALL BY NAME SELECT 'feed' AS origin, line AS body, * FROM feed_lines
    UNION ALL BY NAME SELECT 'posts' AS origin, raw_tweet AS body, * FROM stored_posts
    UNION ALL BY NAME SELECT 'docs' AS origin, doc AS body, * FROM stored_docs
),
as_json AS NOT MATERIALIZED (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END::JSON AS j FROM all_lines
),
extracted AS NOT MATERIALIZED (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(v, '[0-9]+') THEN try_cast(v AS BIGINT) END
            FOR v IN json_extract_string(j, [
                '$.id', '$.timestamp_ms', '$.in_reply_to_status_id', '$.user.id', '$.user.followers_count',
                '$.retweeted_status.id', '$.retweeted_status.favorite_count', '$.retweeted_status.retweet_count',
                '$.delete.status.id'
            ])
        ] AS integers,
        [
            CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END
            FOR v IN json_extract(j, ['$.created_at', '$.text', '$.user.screen_name', '$.user.location'])
        ] AS strings,
        -- Spark writes characters beyond the basic plane as escaped surrogate pairs.
        [
            array_to_string([
                CASE WHEN unicode(c) < 65536 THEN c
                ELSE printf('\u%04X\u%04X', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024) END
                FOR c IN regexp_extract_all(nullif(v::VARCHAR, 'null'), '[\x{0}-\x{FFFF}]+|.')
            ], '')
            FOR v IN json_extract(j, ['$.entities', '$.user'])
        ] AS nested
    FROM as_json
),
typed AS NOT MATERIALIZED (
    SELECT
        *,
        integers[1] AS post_id,
        CASE WHEN integers[2] < 100000000000000 THEN integers[2] END AS ms,
        integers[3] AS parent_id,
        integers[4] AS user_id,
        integers[5] AS followers_count,
        integers[6] AS reposted_id,
        integers[7] AS reposted_favourites,
        integers[8] AS reposted_retweets,
        integers[9] AS deleted_id,
        strings[3] AS screen_name,
        strings[4] AS location,
        make_timestamp(ms * 1000) AS posted_at,
        j IS NOT NULL AS is_object,
        coalesce(json_type(j, '$.in_reply_to_status_id') <> 'NULL', false) AS is_reply,
        post_id IS NOT NULL AND ms IS NOT NULL AND list_count(strings[1:3]) = 3 AS is_post,
        post_id IS NOT NULL AND coalesce(json_type(j, '$.user') = 'OBJECT', false) AS is_document
    FROM extracted
),
parsed AS NOT MATERIALIZED (
    SELECT
        *,
        CASE WHEN is_post THEN {
            'year': year(posted_at)::SMALLINT, 'month': month(posted_at)::SMALLINT, 'date': day(posted_at)::SMALLINT,
            'hour': hour(posted_at)::SMALLINT, 'id': post_id, 'id_str': post_id::VARCHAR, 'created_at': strings[1],
            'tweet_handle': screen_name, 'text': strings[2], 'favourite_count': 0::SMALLINT,
            'retweet_count': 0::SMALLINT, 'entities': nested[1], 'user': nested[2], 'raw_tweet': body
        } END AS wide,
        CASE WHEN is_document THEN {
            '_id': post_id, 'tweet_handle': screen_name,
            'retweet': CASE WHEN json_type(j, '$.retweeted') = 'BOOLEAN' THEN (j ->> '$.retweeted') = 'true' END,
            'doc': body
        } END AS document
    FROM typed
),
log AS (SELECT * FROM parsed WHERE origin = 'log'),
feed AS (SELECT * FROM parsed WHERE origin = 'feed' AND line <> ''),
posts AS (SELECT * FROM parsed WHERE origin = 'posts'),
docs AS (SELECT * FROM parsed WHERE origin = 'docs'),
first_deliveries AS (
    SELECT * FROM log WHERE is_post QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY arrival) = 1
),
logged_documents AS (SELECT unnest(document), logged_at, arrival FROM log WHERE is_document AND NOT is_reply),
logged_rows AS (SELECT unnest(wide), ms, logged_at, arrival FROM log WHERE is_post AND NOT is_reply),
first_documents AS (
    SELECT * EXCLUDE (logged_at, arrival) FROM logged_documents
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY arrival) = 1
),
last_rows AS (
    SELECT * EXCLUDE (ms, logged_at, arrival) FROM logged_rows
    QUALIFY row_number() OVER (PARTITION BY year, month, date, hour, id ORDER BY arrival DESC) = 1
),
recovered_rows AS (
    SELECT * EXCLUDE (ms, logged_at, arrival) FROM logged_rows
    WHERE contains(raw_tweet, 'timestamp_ms') AND ms > 1478716200000 AND ms < 1479282255000
    QUALIFY row_number() OVER (PARTITION BY year, month, date, hour, id ORDER BY arrival DESC) = 1
),
entity_elements AS (
    SELECT year, month, date, hour, id, tweet_handle, kind,
        unnest(json_extract(CASE WHEN json_valid(entities) THEN entities END, path)::JSON[]) -> name AS value
    FROM stored_posts, (
        VALUES ('hashtag', '$.hashtags', 'text'), ('mention', '$.user_mentions', 'screen_name'),
            ('url', '$.urls', 'expanded_url')
    ) AS kinds (kind, path, name)
    WHERE json_type(CASE WHEN json_valid(entities) THEN entities END, path) = 'ARRAY'
),
stored_terms AS (
    SELECT DISTINCT * EXCLUDE (value), CASE kind WHEN 'url' THEN value ->> '$' ELSE lower(value ->> '$') END AS term
    FROM entity_elements
    WHERE json_type(value) = 'VARCHAR' AND (value ->> '$') <> ''
),
last_stop AS (SELECT max(stopped_at) AS stopped_at FROM job_runs WHERE job = 'persist')
