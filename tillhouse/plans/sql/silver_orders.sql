SELECT order_id, customer_id, customer_name, store_id, store_name, ordered_at, ordered_at::DATE AS order_date,
    subtotal, tax_paid, order_total,
    row_number() OVER history AS customer_order_number,
    sum(order_total) OVER history AS customer_running_purchase_amount,
    lag(ordered_at) OVER history AS previous_order_at
FROM bronze_orders
LEFT JOIN bronze_customers USING (customer_id)
LEFT JOIN bronze_stores USING (store_id)
WINDOW history AS (PARTITION BY customer_id ORDER BY ordered_at NULLS LAST, order_id)
