WITH delivered AS (
    SELECT file_name, fields AS f FROM csv_checked_lines
    WHERE reason IS NULL AND fields[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name, fields[1] ORDER BY line_no DESC) = 1
),
stored AS (
    SELECT 'raw_customers.csv' AS file_name, [customer_id] AS f FROM bronze_customers
    UNION ALL SELECT 'raw_orders.csv', [order_id, customer_id, NULL, store_id, NULL, NULL, order_total::VARCHAR]
        FROM bronze_orders
    UNION ALL SELECT 'raw_items.csv', [item_id, order_id, product_sku] FROM bronze_items
    UNION ALL SELECT 'raw_products.csv', [product_sku, NULL, NULL, price::VARCHAR] FROM bronze_products
    UNION ALL SELECT 'raw_stores.csv', [store_id, store_name] FROM bronze_stores
),
merged AS (
    SELECT * FROM delivered
    UNION ALL SELECT * FROM stored s ANTI JOIN delivered d ON d.file_name = s.file_name AND d.f[1] = s.f[1]
),
baskets AS (
    SELECT i.f[2] AS order_id, count(*) AS items, sum(p.f[4]::DECIMAL(18, 2)) AS revenue
    FROM merged i
    LEFT JOIN merged p ON p.file_name = 'raw_products.csv' AND p.f[1] = i.f[3]
    WHERE i.file_name = 'raw_items.csv'
    GROUP BY ALL
)
SELECT s.f[1] AS store_id, s.f[2] AS store_name, count(o.f) AS total_orders,
    coalesce(sum(o.f[7]::DECIMAL(18, 2)), 0) AS total_sales_amount,
    count(DISTINCT c.f[1]) AS customer_count,
    coalesce(sum(items), 0)::BIGINT AS items_sold,
    coalesce(sum(revenue), 0) AS item_revenue,
    dense_rank() OVER (ORDER BY total_sales_amount DESC) AS store_sales_rank
FROM merged s
LEFT JOIN merged o ON o.file_name = 'raw_orders.csv' AND o.f[4] = s.f[1]
LEFT JOIN merged c ON c.file_name = 'raw_customers.csv' AND c.f[1] = o.f[2]
LEFT JOIN baskets ON baskets.order_id = o.f[1]
WHERE s.file_name = 'raw_stores.csv'
GROUP BY 1, 2
