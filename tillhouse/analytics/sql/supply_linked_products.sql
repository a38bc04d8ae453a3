WITH RECURSIVE
uses AS (
    SELECT supply_id, product_sku FROM bronze_supplies JOIN bronze_products USING (product_sku) WHERE is_perishable
),
reached AS (
    SELECT product_sku, product_sku AS other FROM bronze_products
    UNION
    SELECT reached.product_sku, b.product_sku
    FROM reached
    JOIN uses a ON a.product_sku = reached.other
    JOIN uses b USING (supply_id)
)
SELECT product_sku, min(other) AS group_sku, count(*) AS group_size FROM reached GROUP BY product_sku
