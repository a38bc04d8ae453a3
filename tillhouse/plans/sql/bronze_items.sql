SELECT id AS item_id, order_id, sku AS product_sku
FROM raw_items
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_no DESC, line_no DESC) = 1
