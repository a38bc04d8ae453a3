WITH arrivals AS (
    SELECT *, epoch_us(appended_at) // 1000 - committed_ms AS lag_ms, EXISTS (
        SELECT 1 FROM typed_changes e
        WHERE e.topic = c.topic AND e.key = c.key AND e.record_offset < c.record_offset AND e.lsn > c.lsn
    ) AS is_stale
    FROM typed_changes c
)
SELECT table_name, date_trunc('hour', appended_at) AS hour_start, count(*) AS changes, avg(lag_ms) AS mean_lag_ms,
    max(lag_ms) AS max_lag_ms, count(*) FILTER (is_stale) AS stale_changes
FROM arrivals
GROUP BY ALL
