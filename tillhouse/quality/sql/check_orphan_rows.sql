SELECT * FROM (
    SELECT 'fact_orders' AS model, 'customer_id' AS column_name, order_id AS row_key, customer_id AS missing_value
    FROM fact_orders ANTI JOIN dim_customers USING (customer_id)
    UNION ALL SELECT 'fact_orders', 'store_id', order_id, store_id
    FROM fact_orders ANTI JOIN dim_stores USING (store_id)
    UNION ALL SELECT 'fact_order_items', 'order_id', item_id, order_id
    FROM fact_order_items ANTI JOIN fact_orders USING (order_id)
    UNION ALL SELECT 'fact_order_items', 'product_sku', item_id, product_sku
    FROM fact_order_items ANTI JOIN dim_products USING (product_sku)
    UNION ALL SELECT 'fact_order_items', 'customer_id', item_id, customer_id
    FROM fact_order_items ANTI JOIN dim_customers USING (customer_id)
    UNION ALL SELECT 'dim_supplies', 'product_sku', supply_id, product_sku
    FROM dim_supplies ANTI JOIN dim_products USING (product_sku)
)
WHERE missing_value IS NOT NULL
