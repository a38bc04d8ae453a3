WITH delivered AS (
    SELECT fields[1] AS new_id, fields[2] AS new_name
    FROM csv_checked_lines
    WHERE file_name = 'raw_customers.csv' AND reason IS NULL AND new_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY new_id ORDER BY line_no DESC) = 1
)
SELECT coalesce(customer_id, new_id) AS id,
    CASE WHEN customer_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'removed'
        WHEN customer_name IS DISTINCT FROM new_name THEN 'changed' ELSE 'unchanged' END AS status,
    customer_name AS old_name, new_name
FROM bronze_full_refresh
FULL JOIN delivered ON customer_id = new_id
