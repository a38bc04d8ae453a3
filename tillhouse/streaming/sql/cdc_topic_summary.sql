SELECT topic,
    if(record_value IS NULL, 'tombstone',
        CASE json_extract_string(if(json_valid(record_value), record_value, NULL), '$.payload.op')
            WHEN 'r' THEN 'snapshot' WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' ELSE 'other'
        END) AS kind,
    count(DISTINCT record_offset) AS record_count, min(record_offset) AS first_offset,
    max(record_offset) AS last_offset, max(appended_at) AS last_appended_at
FROM change_records
GROUP BY ALL
