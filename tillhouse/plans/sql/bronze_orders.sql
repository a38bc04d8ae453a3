SELECT id AS order_id, customer AS customer_id, ordered_at, store_id, subtotal, tax_paid, order_total
FROM raw_orders
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_no DESC, line_no DESC) = 1
