SELECT id AS store_id, name AS store_name, opened_at, tax_rate
FROM raw_stores
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_no DESC, line_no DESC) = 1
