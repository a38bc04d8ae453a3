SELECT file_name, line_no, reason, column_name, line FROM csv_checked_lines WHERE reason IS NOT NULL
