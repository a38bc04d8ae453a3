SELECT record_offset, op, lsn, epoch_ms(committed_ms) AS committed_at, key[1] AS order_id, customer_id, ordered_at,
    store_id, subtotal, tax_paid, order_total, bronze_loaded_at
FROM typed_changes
WHERE table_name = 'bronze_orders'
