SELECT store_id, date_trunc('hour', ordered_at) AS hour_start, count(*) AS order_count,
    coalesce(sum(order_total), 0) AS sales_amount, coalesce(sum(tax_paid), 0) AS tax_amount
FROM orders_insert_only_sink
WHERE ordered_at IS NOT NULL
GROUP BY ALL
