SELECT store_id, ordered_at::DATE AS order_date, store_name, count(*) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(order_total), 0) AS sales_amount, coalesce(sum(tax_paid), 0) AS tax_amount,
    sum(sales_amount) OVER (PARTITION BY store_id ORDER BY order_date) AS running_sales_amount
FROM bronze_orders
LEFT JOIN bronze_stores USING (store_id)
WHERE ordered_at IS NOT NULL
GROUP BY store_id, order_date, store_name
