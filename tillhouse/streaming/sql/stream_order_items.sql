SELECT item_id, order_id, product_sku, customer_id, ordered_at, price AS item_price,
    count(*) OVER (PARTITION BY order_id) AS items_in_order
FROM cdc_replica_items
LEFT JOIN cdc_replica_orders USING (order_id)
LEFT JOIN cdc_replica_products USING (product_sku)
