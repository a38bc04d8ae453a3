SELECT item_id, i.product_sku, o.ordered_at, c.price AS sale_price, p.price AS current_price
FROM cdc_replica_items i
LEFT JOIN cdc_replica_orders o USING (order_id)
LEFT JOIN cdc_replica_products p USING (product_sku)
LEFT JOIN typed_changes c
    ON c.table_name = 'bronze_products' AND c.key[1] = i.product_sku AND epoch_ms(c.committed_ms) <= o.ordered_at
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY c.lsn DESC, c.record_offset DESC) = 1
