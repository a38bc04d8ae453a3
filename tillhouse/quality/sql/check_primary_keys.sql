SELECT table_name, load_no, sum(lines)::BIGINT AS line_count, sum(if(has_key, 0, lines))::BIGINT AS null_key_lines,
    count(*) FILTER (has_key) AS distinct_keys, count(*) FILTER (has_key AND lines > 1) AS duplicated_keys,
    null_key_lines = 0 AND duplicated_keys = 0 AS key_is_valid
FROM (SELECT table_name, load_no, row_key, product_sku, has_key, count(*) AS lines FROM delivered_lines GROUP BY ALL)
GROUP BY table_name, load_no
