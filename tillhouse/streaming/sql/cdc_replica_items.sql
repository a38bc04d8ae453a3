SELECT key[1] AS item_id, order_id, product_sku, bronze_loaded_at FROM live_changes WHERE table_name = 'bronze_items'
