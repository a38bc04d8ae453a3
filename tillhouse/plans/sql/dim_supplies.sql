SELECT md5(supply_id || '|' || product_sku) AS supply_key, supply_id, product_sku, * EXCLUDE (supply_id, product_sku)
FROM silver_supplies
