SELECT line_no, fields[1] AS id, fields[2] AS customer, fields[3]::TIMESTAMP AS ordered_at, fields[4] AS store_id,
    fields[5]::DECIMAL(18, 2) AS subtotal, fields[6]::DECIMAL(18, 2) AS tax_paid,
    fields[7]::DECIMAL(18, 2) AS order_total
FROM csv_checked_lines
WHERE file_name = 'raw_orders.csv' AND reason IS NULL
