SELECT line_no, fields[1] AS sku, fields[2] AS name, fields[3] AS type, fields[4]::DECIMAL(18, 2) AS price,
    fields[5] AS description
FROM csv_checked_lines
WHERE file_name = 'raw_products.csv' AND reason IS NULL
