SELECT
    log_partition,
    min(log_offset) AS first_offset,
    max(log_offset) AS last_offset,
    count(*) AS n_records,
    count(*) FILTER (step > 1) AS n_gaps,
    coalesce(sum(step - 1), 0)::BIGINT AS n_skipped,
    min(logged_at) AS oldest_at,
    count(*) FILTER (waiting) AS n_backlog,
    min(log_offset) FILTER (waiting) AS resume_offset
FROM (
    SELECT *,
        log_offset - lag(log_offset) OVER (PARTITION BY log_partition ORDER BY log_offset) AS step,
        coalesce(logged_at >= (FROM last_stop), true) AS waiting
    FROM topic_log
)
GROUP BY log_partition
