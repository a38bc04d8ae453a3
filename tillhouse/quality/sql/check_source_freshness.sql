WITH stamps AS (
    SELECT table_name, count(lsn) - count(bronze_loaded_at) AS unstamped_rows, max(bronze_loaded_at) AS last_loaded_at
    FROM listed_tables
    LEFT JOIN live_changes USING (table_name)
    GROUP BY ALL
),
ages AS (SELECT *, epoch_us(TIMESTAMP '2025-01-15') - epoch_us(last_loaded_at) AS micros FROM stamps)
SELECT * EXCLUDE (micros), micros // 1000000 - (micros % 1000000 < 0)::INT AS age_seconds,
    CASE WHEN age_seconds <= 43200 THEN 'pass' WHEN age_seconds <= 86400 THEN 'warn' ELSE 'error' END AS status
FROM ages
