-- Each line as its key, its texts, and whether each of its other values is null.
WITH lines (table_name, key, load_no, line_no, texts, missing) AS (
    SELECT 'raw_customers', [id], load_no, line_no, [id, name], []::BOOLEAN[] FROM raw_customers
    UNION ALL SELECT 'raw_orders', [id], load_no, line_no, [id, customer, store_id],
        [ordered_at IS NULL, subtotal IS NULL, tax_paid IS NULL, order_total IS NULL] FROM raw_orders
    UNION ALL SELECT 'raw_items', [id], load_no, line_no, [id, order_id, sku], [] FROM raw_items
    UNION ALL SELECT 'raw_products', [sku], load_no, line_no, [sku, name, type, description], [price IS NULL]
        FROM raw_products
    UNION ALL SELECT 'raw_stores', [id], load_no, line_no, [id, name], [opened_at IS NULL, tax_rate IS NULL]
        FROM raw_stores
    UNION ALL SELECT 'raw_supplies', [id, sku], load_no, line_no, [id, name, sku],
        [cost IS NULL, perishable IS NULL, updated_at IS NULL] FROM raw_supplies
),
exported AS (
    SELECT table_name, list_sum([strlen(text) FOR text IN texts]) AS bytes,
        len([text FOR text IN texts IF ifnull(text, '') = '']) + len([flag FOR flag IN missing IF flag]) AS nulls
    FROM lines
    WHERE list_count(key) = len(key)
    QUALIFY row_number() OVER (PARTITION BY table_name, key ORDER BY load_no DESC, line_no DESC) = 1
)
SELECT table_name, count(nulls) AS loaded_rows, ifnull(sum(nulls), 0)::BIGINT AS null_fields,
    ifnull(sum(bytes), 0)::BIGINT AS text_bytes, 0::BIGINT AS differing_rows
FROM (SELECT replace(table_name, 'bronze_', 'raw_') AS table_name FROM listed_tables)
LEFT JOIN exported USING (table_name)
GROUP BY table_name
