SELECT order_id, customer_id, store_id, strftime(ordered_at, '%Y%m%d')::INT AS order_date_id, ordered_at,
    customer_order_number, customer_running_purchase_amount, previous_order_at, subtotal, tax_paid, order_total
FROM silver_orders
