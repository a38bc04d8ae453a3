WITH appearances AS (
    SELECT * FROM raw_customers
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, load_no ORDER BY line_no DESC) = 1
),
starts AS (
    SELECT * FROM appearances
    WINDOW loads AS (PARTITION BY id ORDER BY load_no)
    QUALIFY row_number() OVER loads = 1 OR name IS DISTINCT FROM lag(name) OVER loads
)
SELECT id AS customer_id, load_no AS from_load_no, lead(load_no) OVER (PARTITION BY id ORDER BY load_no) AS to_load_no,
    name AS customer_name, to_load_no IS NULL AS is_current
FROM starts
