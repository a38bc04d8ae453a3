SELECT id AS customer_id, name AS customer_name
FROM raw_customers
WHERE id IS NOT NULL AND load_no = (SELECT max(load_no) FROM raw_customers)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
