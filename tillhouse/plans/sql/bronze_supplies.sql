SELECT id AS supply_id, name AS supply_name, cost, perishable AS is_perishable, sku AS product_sku
FROM raw_supplies
WHERE id IS NOT NULL AND sku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, sku ORDER BY load_no DESC, line_no DESC) = 1
