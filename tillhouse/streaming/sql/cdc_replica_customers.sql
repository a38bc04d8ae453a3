SELECT key[1] AS customer_id, customer_name, bronze_loaded_at FROM live_changes WHERE table_name = 'bronze_customers'
