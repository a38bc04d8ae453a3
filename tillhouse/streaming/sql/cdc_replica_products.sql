SELECT key[1] AS product_sku, product_name, product_type, price, product_description, bronze_loaded_at
FROM live_changes
WHERE table_name = 'bronze_products'
