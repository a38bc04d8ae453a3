SELECT DISTINCT order_id, product_sku AS sku FROM bronze_items WHERE order_id IS NOT NULL AND product_sku IS NOT NULL
