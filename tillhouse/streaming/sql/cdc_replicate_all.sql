SELECT t.table_name,
    count(*) FILTER (outcome = 'change') AS changes,
    count(*) FILTER (outcome = 'tombstone') AS tombstones,
    count(*) FILTER (outcome LIKE 'bad%') AS rejected,
    (SELECT count(*) FROM live_changes WHERE table_name = t.table_name) AS live_rows,
    (SELECT count(*) FROM typed_changes WHERE table_name = t.table_name AND is_newest AND op = 'd') AS deleted_keys
FROM listed_tables t
LEFT JOIN opened_records USING (table_name)
GROUP BY t.table_name
