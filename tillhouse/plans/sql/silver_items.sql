SELECT item_id, order_id, customer_id, customer_name, ordered_at, product_sku, product_name, product_type,
    price AS item_price,
    row_number() OVER (same_order ORDER BY item_id) AS item_number_in_order,
    count(*) OVER same_order AS items_in_order
FROM bronze_items
LEFT JOIN bronze_orders USING (order_id)
LEFT JOIN bronze_customers USING (customer_id)
LEFT JOIN bronze_products USING (product_sku)
WINDOW same_order AS (PARTITION BY order_id)
