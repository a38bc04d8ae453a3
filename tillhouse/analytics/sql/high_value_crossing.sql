SELECT customer_id, order_id, ordered_at, customer_order_number, customer_running_purchase_amount,
    total_purchase_amount >= 5000 AS still_high_value
FROM fact_orders
JOIN dim_customers USING (customer_id)
WHERE customer_running_purchase_amount >= 5000
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_order_number) = 1
