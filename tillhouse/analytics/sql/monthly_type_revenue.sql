WITH months AS (
    SELECT date_trunc('month', ordered_at)::DATE AS month_start, ifnull(product_type, 'unknown') AS product_type,
        count(*) AS items_sold, coalesce(sum(price), 0) AS revenue
    FROM bronze_items
    JOIN bronze_orders USING (order_id)
    JOIN bronze_products USING (product_sku)
    WHERE ordered_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT m.*, m.revenue::DOUBLE / nullif(sum(m.revenue) OVER (PARTITION BY m.month_start), 0) AS revenue_share,
    p.revenue AS previous_month_revenue
FROM months m
LEFT JOIN months p ON p.product_type = m.product_type AND p.month_start + INTERVAL 1 MONTH = m.month_start
