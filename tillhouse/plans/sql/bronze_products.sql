SELECT sku AS product_sku, name AS product_name, type AS product_type, price, description AS product_description
FROM raw_products
WHERE sku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY load_no DESC, line_no DESC) = 1
