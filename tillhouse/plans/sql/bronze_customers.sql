SELECT id AS customer_id, name AS customer_name
FROM raw_customers
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_no DESC, line_no DESC) = 1
