SELECT key[1] AS order_id, customer_id, ordered_at, store_id, order_total, lsn
FROM typed_changes
WHERE table_name = 'bronze_orders' AND committed_ms <= epoch_ms(TIMESTAMP '2025-01-08')
QUALIFY row_number() OVER (PARTITION BY key ORDER BY lsn DESC, record_offset DESC) = 1 AND op <> 'd'
