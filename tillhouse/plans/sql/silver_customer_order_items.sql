SELECT item_id AS order_item_id, bronze_items.order_id, customer_id, product_sku, customer_name, ordered_at,
    product_name, price AS product_price, product_description
FROM bronze_customers
LEFT JOIN bronze_orders USING (customer_id)
LEFT JOIN bronze_items USING (order_id)
LEFT JOIN bronze_products USING (product_sku)
