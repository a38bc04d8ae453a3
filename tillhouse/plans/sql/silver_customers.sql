SELECT customer_id, customer_name,
    count(order_id) AS total_orders,
    coalesce(sum(order_total), 0) AS total_purchase_amount,
    coalesce((sum(order_total) * 100)::DOUBLE / (count(order_total) * 100), 0) AS avg_order_amount,
    min(ordered_at) AS first_order_at,
    max(ordered_at) AS last_order_at,
    dense_rank() OVER (ORDER BY total_purchase_amount DESC) AS customer_value_rank,
    if(total_purchase_amount >= 5000, 'high_value', if(total_purchase_amount > 0, 'active', 'no_orders'))
        AS customer_segment
FROM bronze_customers
LEFT JOIN bronze_orders USING (customer_id)
GROUP BY customer_id, customer_name
