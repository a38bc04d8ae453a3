-- Each record of the listed topics once, with its envelope taken apart.
WITH parsed AS (
    SELECT DISTINCT *, if(json_valid(record_key), record_key, NULL)::JSON AS k,
        if(json_valid(record_value), record_value, NULL)::JSON AS v
    FROM change_records
    JOIN listed_tables USING (topic)
),
fields AS (
    SELECT *, [json_extract_string(k, '$.payload.' || name) FOR name IN key_names] AS key,
        json_extract_string(v, '$.payload.op') AS op,
        try_cast(regexp_extract(json_extract(v, '$.payload.source.lsn'), '^-?\d+$') AS BIGINT) AS lsn,
        try_cast(regexp_extract(json_extract(v, '$.payload.source.ts_ms'), '^-?\d+$') AS BIGINT) AS committed_ms
    FROM parsed
)
SELECT table_name, topic, record_offset, appended_at, record_key, key, op, lsn, committed_ms,
    if(op = 'd', NULL, json_extract(v, '$.payload.after')) AS after,
    CASE WHEN record_value IS NULL THEN 'tombstone' WHEN list_count(key) < len(key) THEN 'bad_key'
        WHEN v IS NULL THEN 'bad_json' WHEN ifnull(op, '') NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op'
        WHEN lsn IS NULL THEN 'bad_lsn' ELSE 'change' END AS outcome
FROM fields
