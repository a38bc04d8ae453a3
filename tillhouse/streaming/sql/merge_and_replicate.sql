WITH keys AS (
    SELECT DISTINCT table_name, load_no, row_key, product_sku, has_key,
        load_no = min(load_no) OVER (PARTITION BY table_name) AS is_snapshot,
        load_no = min(load_no) OVER (PARTITION BY table_name, row_key, product_sku) AS is_new
    FROM delivered_lines
)
SELECT replace(keys.table_name, 'raw_', 'bronze_') AS table_name, load_no,
    count(*) FILTER (has_key AND is_snapshot) AS snapshot_events,
    count(*) FILTER (has_key AND is_new AND NOT is_snapshot) AS insert_events,
    count(*) FILTER (has_key AND NOT is_new) AS update_events,
    (sum(snapshot_events + insert_events) OVER (PARTITION BY keys.table_name ORDER BY load_no))::BIGINT AS replica_rows,
    0::BIGINT AS differing_rows
FROM keys
GROUP BY keys.table_name, load_no
