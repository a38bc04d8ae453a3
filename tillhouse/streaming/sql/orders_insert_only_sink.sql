SELECT order_id,
    if(json_type(payload, 'customer_id') = 'VARCHAR', payload ->> 'customer_id', NULL) AS customer_id,
    make_timestamp(try_cast(regexp_extract(payload -> 'ordered_at', '^-?\d+$') AS BIGINT)) AS ordered_at,
    if(json_type(payload, 'store_id') = 'VARCHAR', payload ->> 'store_id', NULL) AS store_id,
    try_cast(regexp_extract(payload -> 'subtotal', '^"(-?\d{1,16}(\.\d{1,2})?)"$', 1) AS DECIMAL(18, 2)) AS subtotal,
    try_cast(regexp_extract(payload -> 'tax_paid', '^"(-?\d{1,16}(\.\d{1,2})?)"$', 1) AS DECIMAL(18, 2)) AS tax_paid,
    try_cast(regexp_extract(payload -> 'order_total', '^"(-?\d{1,16}(\.\d{1,2})?)"$', 1) AS DECIMAL(18, 2))
        AS order_total,
    record_offset
FROM opened_order_messages
WHERE accepted
