SELECT store_id, product_sku, store_name, product_name, count(*) AS items_sold, sum(price) AS revenue,
    dense_rank() OVER (PARTITION BY store_id ORDER BY revenue DESC) AS revenue_rank
FROM bronze_items
JOIN bronze_orders USING (order_id)
JOIN bronze_stores USING (store_id)
JOIN bronze_products USING (product_sku)
WHERE price IS NOT NULL
GROUP BY store_id, product_sku, store_name, product_name
QUALIFY revenue_rank <= 5
