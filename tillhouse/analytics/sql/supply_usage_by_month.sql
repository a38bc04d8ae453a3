SELECT supply_id, date_trunc('month', ordered_at)::DATE AS month_start, count(*) AS units_used,
    count(DISTINCT product_sku) AS product_count, coalesce(sum(cost), 0) AS total_cost,
    count(*) FILTER (is_perishable) AS perishable_units
FROM bronze_items
JOIN bronze_orders USING (order_id)
JOIN bronze_supplies USING (product_sku)
WHERE ordered_at IS NOT NULL
GROUP BY ALL
