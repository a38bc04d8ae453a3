SELECT merged.customer_id, if(kept.customer_id IS NULL, 'd', 'r') AS op, kept.customer_name
FROM bronze_customers merged
LEFT JOIN bronze_full_refresh kept ON kept.customer_id = merged.customer_id
