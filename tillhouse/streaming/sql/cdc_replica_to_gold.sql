SELECT product_sku, product_type, price, coalesce(sold, 0) AS total_items_sold,
    coalesce(sold * price, 0)::DECIMAL(38, 2) AS total_item_revenue,
    coalesce(supplies, 0) AS supply_count, coalesce(cost, 0) AS total_supply_cost,
    dense_rank() OVER (PARTITION BY product_type ORDER BY total_item_revenue DESC) AS revenue_rank_in_product_type
FROM cdc_replica_products
LEFT JOIN (SELECT product_sku, count(*) AS sold FROM cdc_replica_items GROUP BY ALL) USING (product_sku)
LEFT JOIN (SELECT product_sku, count(*) AS supplies, sum(cost) AS cost FROM cdc_replica_supplies GROUP BY ALL)
    USING (product_sku)
