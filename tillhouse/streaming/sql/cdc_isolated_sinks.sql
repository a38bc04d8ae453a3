WITH phases AS (
    SELECT phase_no::INT AS phase_no, table_name FROM range(1, 4) numbers (phase_no), (SELECT * FROM listed_tables)
),
arrived AS (
    SELECT *, if(appended_at < TIMESTAMP '2025-01-08', 1, 2) AS offered_in,
        if(offered_in = 2 AND table_name = 'bronze_orders', 3, offered_in) AS consumed_in
    FROM opened_records
),
seen AS (
    SELECT phases.*, consumed_in <= phase_no AS consumed, outcome, op, row_number() OVER (
        PARTITION BY phase_no, phases.table_name, consumed_in <= phase_no, outcome, key
        ORDER BY lsn DESC, record_offset DESC
    ) AS place
    FROM phases
    LEFT JOIN arrived ON arrived.table_name = phases.table_name AND offered_in <= phase_no
)
SELECT phase_no, table_name, if(count(*) FILTER (NOT consumed) > 0, 'failed', 'ok') AS state,
    count(*) FILTER (consumed) AS consumed_records, count(*) FILTER (NOT consumed) AS pending_records,
    count(*) FILTER (consumed AND outcome = 'change' AND place = 1 AND op <> 'd') AS live_rows
FROM seen
GROUP BY phase_no, table_name
