WITH routes AS (
    SELECT 'shop_bronze.' || table_name AS routed_topic, topic, key_names FROM listed_tables
    UNION ALL VALUES
        ('shop_archive.bronze_orders', 'shop.shop_archive.bronze_orders', ['order_id']),
        ('eu.bronze_orders', 'shop.eu.shop_bronze.bronze_orders', ['order_id']),
        ('workshop.bronze_orders', 'workshop.shop_bronze.bronze_orders', ['order_id'])
),
parsed AS (
    SELECT DISTINCT routes.*, record_offset, if(json_valid(record_key), record_key, NULL)::JSON AS k,
        if(json_valid(record_value), record_value, NULL)::JSON AS v
    FROM routes
    LEFT JOIN change_records ON change_records.topic = routes.topic
),
fields AS (
    SELECT *, [json_extract_string(k, '$.payload.' || name) FOR name IN key_names] AS key,
        json_extract_string(v, '$.payload.op') AS op,
        try_cast(regexp_extract(json_extract(v, '$.payload.source.lsn'), '^-?\d+$') AS BIGINT) AS lsn
    FROM parsed
),
judged AS (
    SELECT *, list_count(key) = len(key) AND op IN ('r', 'c', 'u', 'd') AND lsn IS NOT NULL AS is_change FROM fields
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY topic, is_change, key ORDER BY lsn DESC, record_offset DESC) AS place
    FROM judged
)
SELECT routed_topic, topic AS source_topic, count(record_offset) AS record_count,
    count(*) FILTER (is_change AND place = 1 AND op <> 'd') AS live_rows, max(lsn) FILTER (is_change) AS max_lsn
FROM placed
GROUP BY ALL
