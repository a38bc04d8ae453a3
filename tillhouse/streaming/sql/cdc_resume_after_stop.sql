WITH runs AS (
    SELECT run_no::INT AS run_no, table_name FROM range(1, 3) numbers (run_no), (SELECT * FROM listed_tables)
),
arrived AS (SELECT *, if(appended_at < TIMESTAMP '2025-01-08', 1, 2) AS first_run FROM opened_records),
seen AS (
    SELECT runs.*, first_run, outcome, op, lsn, row_number() OVER (
        PARTITION BY run_no, runs.table_name, outcome, key ORDER BY lsn DESC, record_offset DESC
    ) AS place
    FROM runs
    LEFT JOIN arrived ON arrived.table_name = runs.table_name AND first_run <= run_no
)
SELECT run_no, table_name, count(*) FILTER (first_run = run_no) AS records_read,
    count(*) FILTER (outcome = 'change' AND place = 1 AND op <> 'd') AS live_rows,
    max(lsn) FILTER (outcome = 'change') AS max_lsn
FROM seen
GROUP BY ALL
