SELECT id AS supply_id, name AS supply_name, cost, perishable AS is_perishable, sku AS product_sku, updated_at, load_no
FROM supply_lines_with_mark
WHERE is_first OR updated_at > mark
QUALIFY row_number() OVER (PARTITION BY id, sku ORDER BY load_no DESC, line_no DESC) = 1
