WITH counted AS (
    SELECT p.*,
        (SELECT count(*) FROM bronze_items WHERE product_sku = p.product_sku) AS total_items_sold,
        (SELECT coalesce(count(*) * p.price, 0)::DECIMAL(38, 2) FROM bronze_items WHERE product_sku = p.product_sku)
            AS total_item_revenue,
        (SELECT count(*) FROM bronze_supplies WHERE product_sku = p.product_sku) AS supply_count,
        (SELECT coalesce(sum(cost), 0) FROM bronze_supplies WHERE product_sku = p.product_sku) AS total_supply_cost
    FROM bronze_products p
)
SELECT *, avg(price) OVER same_type AS avg_price_in_product_type,
    dense_rank() OVER (same_type ORDER BY total_item_revenue DESC) AS revenue_rank_in_product_type
FROM counted
WINDOW same_type AS (PARTITION BY product_type)
