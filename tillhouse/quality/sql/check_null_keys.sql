SELECT table_name, load_no, line_no, if(table_name = 'raw_products', 'sku', 'id') AS column_name
FROM delivered_lines
WHERE row_key IS NULL
UNION ALL
SELECT table_name, load_no, line_no, 'sku'
FROM delivered_lines
WHERE table_name = 'raw_supplies' AND product_sku IS NULL
