SELECT topic, if(regexp_full_match(topic, 'shop\.[^.]+\.[^.]+'), topic[6:], topic) AS routed_topic, table_name,
    count(DISTINCT record_offset) AS record_count
FROM change_records
LEFT JOIN listed_tables USING (topic)
GROUP BY ALL
