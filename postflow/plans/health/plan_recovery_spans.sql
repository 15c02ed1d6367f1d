WITH lossy AS (
    SELECT ms // 3600000 AS epoch_hour, count(DISTINCT id) AS n_logged,
        count(DISTINCT id) FILTER (kept.id IS NULL) AS n_missing
    FROM logged_rows LEFT JOIN stored_posts AS kept USING (year, month, date, hour, id)
    GROUP BY ALL
    HAVING n_missing * 10 > n_logged
)
SELECT min(epoch_hour) * 3600000 - 1 AS lo_ms, (max(epoch_hour) + 1) * 3600000 AS hi_ms, count(*) AS n_hours,
    sum(n_logged)::BIGINT AS n_logged, sum(n_missing)::BIGINT AS n_missing
FROM (SELECT *, epoch_hour - row_number() OVER (ORDER BY epoch_hour) AS span FROM lossy)
GROUP BY span
