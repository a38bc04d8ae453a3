SELECT customer_id, count(*) AS total_orders, coalesce(sum(order_total), 0) AS total_purchase_amount,
    max(ordered_at) AS last_order_at,
    if(total_purchase_amount >= 5000, 'high_value', if(total_purchase_amount > 0, 'active', 'no_orders'))
        AS customer_segment
FROM cdc_replica_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
