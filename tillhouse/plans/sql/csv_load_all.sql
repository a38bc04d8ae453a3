SELECT file_name, count(line_no) AS data_lines, count(line_no) - count(reason) AS loaded_rows,
    count(reason) AS rejected_lines,
    coalesce(sum(len(fields) - list_count(fields)) FILTER (reason IS NULL), 0)::BIGINT AS null_fields
FROM csv_layouts
LEFT JOIN csv_checked_lines USING (file_name)
GROUP BY file_name
