WITH margins AS (
    SELECT product_sku, price, coalesce(sum(cost), 0) AS total_supply_cost,
        coalesce(sum(cost) FILTER (is_perishable), 0) AS perishable_cost,
        price - total_supply_cost AS unit_margin, coalesce(sold, 0) AS total_items_sold,
        unit_margin * total_items_sold AS total_margin
    FROM bronze_products
    LEFT JOIN bronze_supplies USING (product_sku)
    LEFT JOIN (SELECT product_sku, count(*) AS sold FROM bronze_items GROUP BY ALL) USING (product_sku)
    GROUP BY product_sku, price, sold
)
SELECT *, if(total_margin IS NULL, NULL, dense_rank() OVER (ORDER BY total_margin DESC NULLS LAST)) AS margin_rank
FROM margins
