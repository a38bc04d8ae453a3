SELECT key[1] AS supply_id, key[2] AS product_sku, supply_name, cost, is_perishable, bronze_loaded_at
FROM live_changes
WHERE table_name = 'bronze_supplies'
