SELECT table_name, load_no, row_key, product_sku, count(*) AS line_count, max(line_no) AS last_line_no,
    count(DISTINCT (content, updated_at)) > 1 AS conflicting
FROM delivered_lines
WHERE has_key
GROUP BY ALL
HAVING count(*) > 1
