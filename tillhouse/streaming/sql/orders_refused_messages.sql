SELECT record_offset, order_id, if(usable, 'duplicate_key', 'unreadable') AS reason
FROM opened_order_messages
WHERE NOT accepted
