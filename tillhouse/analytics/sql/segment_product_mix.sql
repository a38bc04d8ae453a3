SELECT customer_segment, ifnull(product_type, 'unknown') AS product_type, count(DISTINCT customer_id) AS buyers,
    count(*) AS items_sold, coalesce(sum(price), 0) AS revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY customer_segment), 0) AS revenue_share
FROM bronze_items
JOIN bronze_orders USING (order_id)
JOIN dim_customers USING (customer_id)
JOIN bronze_products USING (product_sku)
GROUP BY 1, 2
