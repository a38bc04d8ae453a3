-- The changes of all listed tables, with every column that any of them has.
SELECT *,
    row_number() OVER (PARTITION BY table_name, key ORDER BY lsn DESC, record_offset DESC) = 1 AS is_newest,
    if(json_type(after, 'customer_id') = 'VARCHAR', after ->> 'customer_id', NULL) AS customer_id,
    if(json_type(after, 'customer_name') = 'VARCHAR', after ->> 'customer_name', NULL) AS customer_name,
    if(json_type(after, 'store_id') = 'VARCHAR', after ->> 'store_id', NULL) AS store_id,
    if(json_type(after, 'store_name') = 'VARCHAR', after ->> 'store_name', NULL) AS store_name,
    if(json_type(after, 'order_id') = 'VARCHAR', after ->> 'order_id', NULL) AS order_id,
    if(json_type(after, 'product_sku') = 'VARCHAR', after ->> 'product_sku', NULL) AS product_sku,
    if(json_type(after, 'product_name') = 'VARCHAR', after ->> 'product_name', NULL) AS product_name,
    if(json_type(after, 'product_type') = 'VARCHAR', after ->> 'product_type', NULL) AS product_type,
    if(json_type(after, 'product_description') = 'VARCHAR', after ->> 'product_description', NULL)
        AS product_description,
    if(json_type(after, 'supply_name') = 'VARCHAR', after ->> 'supply_name', NULL) AS supply_name,
    try_cast(regexp_extract(after -> 'subtotal', '^"(-?\d{1,16}(\.\d{1,2})?)"$', 1) AS DECIMAL(18, 2)) AS subtotal,
    try_cast(regexp_extract(after -> 'tax_paid', '^"(-?\d{1,16}(\.\d{1,2})?)"$', 1) AS DECIMAL(18, 2)) AS tax_paid,
    try_cast(regexp_extract(after -> 'order_total', '^"(-?\d{1,16}(\.\d{1,2})?)"$', 1) AS DECIMAL(18, 2))
        AS order_total,
    try_cast(regexp_extract(after -> 'price', '^"(-?\d{1,16}(\.\d{1,2})?)"$', 1) AS DECIMAL(18, 2)) AS price,
    try_cast(regexp_extract(after -> 'cost', '^"(-?\d{1,16}(\.\d{1,2})?)"$', 1) AS DECIMAL(18, 2)) AS cost,
    try_cast(regexp_extract(after -> 'tax_rate', '^"(-?\d{1,5}(\.\d{1,4})?)"$', 1) AS DECIMAL(9, 4)) AS tax_rate,
    make_timestamp(try_cast(regexp_extract(after -> 'ordered_at', '^-?\d+$') AS BIGINT)) AS ordered_at,
    make_timestamp(try_cast(regexp_extract(after -> 'opened_at', '^-?\d+$') AS BIGINT)) AS opened_at,
    try_cast(regexp_extract(after -> 'is_perishable', '^(true|false)$') AS BOOLEAN) AS is_perishable,
    try_cast(regexp_extract(after -> 'bronze_loaded_at', '^"([\d-]{10}T[\d:]{8}(\.\d{1,6})?)Z"$', 1) AS TIMESTAMP)
        AS bronze_loaded_at
FROM opened_records
WHERE outcome = 'change'
