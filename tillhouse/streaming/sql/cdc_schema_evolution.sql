SELECT table_name, member.key AS column_name, min(lsn) AS first_lsn,
    count(*) FILTER (is_newest AND member.type <> 'NULL') AS filled_rows
FROM typed_changes, json_each(after) member
WHERE json_type(after) = 'OBJECT'
GROUP BY ALL
