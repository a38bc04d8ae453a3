SELECT bronze_supplies.*, product_name, product_type,
    sum(cost) OVER recipe AS total_supply_cost_for_product,
    count(*) OVER recipe AS supply_count_for_product,
    row_number() OVER (recipe ORDER BY cost DESC NULLS FIRST, supply_id) AS supply_cost_rank_for_product
FROM bronze_supplies
LEFT JOIN bronze_products USING (product_sku)
WINDOW recipe AS (PARTITION BY product_sku)
