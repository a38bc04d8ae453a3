SELECT key[1] AS store_id, store_name, opened_at, tax_rate, bronze_loaded_at
FROM live_changes
WHERE table_name = 'bronze_stores'
