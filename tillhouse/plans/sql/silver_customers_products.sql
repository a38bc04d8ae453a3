SELECT bronze_customers.*, bronze_products.product_sku, product_name,
    count(DISTINCT bronze_orders.order_id) AS total_orders_for_product,
    sum(price) AS total_purchase_amount_for_product,
    avg(price) AS avg_order_amount_for_product
FROM bronze_items
LEFT JOIN bronze_orders USING (order_id)
LEFT JOIN bronze_customers USING (customer_id)
LEFT JOIN bronze_products USING (product_sku)
GROUP BY ALL
