SELECT customer_id,
    CASE WHEN r.customer_id IS NULL THEN 'batch_only' WHEN b.customer_id IS NULL THEN 'replica_only'
        ELSE 'different' END AS status,
    b.customer_name AS batch_name, r.customer_name AS replica_name
FROM bronze_customers b
FULL JOIN cdc_replica_customers r USING (customer_id)
WHERE status <> 'different' OR batch_name IS DISTINCT FROM replica_name
