-- Each order message once. It is accepted if it is the first usable one of its order.
WITH parsed AS (
    SELECT DISTINCT record_offset,
        json_extract_string(if(json_valid(record_key), record_key, NULL), '$.payload.order_id') AS order_id,
        json_extract(if(json_valid(record_value), record_value, NULL), '$.payload') AS payload,
        order_id IS NOT NULL AND json_type(payload) IS NOT DISTINCT FROM 'OBJECT' AS usable
    FROM order_messages
)
SELECT *, usable AND row_number() OVER (PARTITION BY order_id, usable ORDER BY record_offset) = 1 AS accepted
FROM parsed
