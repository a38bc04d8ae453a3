SELECT store_id, store_name, opened_at, tax_rate,
    count(order_id) AS total_orders,
    coalesce(sum(order_total), 0) AS total_sales_amount,
    coalesce((sum(order_total) * 100)::DOUBLE / (count(order_total) * 100), 0) AS avg_order_amount,
    min(ordered_at) AS first_order_at,
    max(ordered_at) AS last_order_at,
    dense_rank() OVER (ORDER BY total_sales_amount DESC) AS store_sales_rank
FROM bronze_stores
LEFT JOIN bronze_orders USING (store_id)
GROUP BY store_id, store_name, opened_at, tax_rate
