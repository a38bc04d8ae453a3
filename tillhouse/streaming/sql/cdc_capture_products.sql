SELECT load_no, sku AS product_sku,
    CASE WHEN load_no = (SELECT min(load_no) FROM raw_products) THEN 'r'
        WHEN load_no = min(load_no) OVER (PARTITION BY sku) THEN 'c' ELSE 'u' END AS op,
    name AS product_name, type AS product_type, price, description AS product_description
FROM raw_products
WHERE sku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY load_no, sku ORDER BY line_no DESC) = 1
