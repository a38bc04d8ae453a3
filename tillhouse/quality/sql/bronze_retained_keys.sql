SELECT table_name, row_key, product_sku, min(load_no) AS first_load_no, max(load_no) AS last_load_no
FROM (SELECT *, max(load_no) OVER (PARTITION BY table_name) AS newest FROM delivered_lines)
WHERE has_key AND table_name NOT IN ('raw_orders', 'raw_items')
GROUP BY ALL
HAVING max(load_no) < max(newest)
