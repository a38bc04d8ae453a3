-- Each line of the six raw tables once. content holds the compared values, without updated_at.
SELECT 'raw_customers' AS table_name, load_no, line_no, id AS row_key, NULL::VARCHAR AS product_sku,
    id IS NOT NULL AS has_key, json_array(name)::VARCHAR AS content, NULL::TIMESTAMP AS updated_at
FROM raw_customers
UNION
SELECT 'raw_orders', load_no, line_no, id, NULL, id IS NOT NULL,
    json_array(customer, ordered_at, store_id, subtotal::VARCHAR, tax_paid::VARCHAR, order_total::VARCHAR), NULL
FROM raw_orders
UNION
SELECT 'raw_items', load_no, line_no, id, NULL, id IS NOT NULL, json_array(order_id, sku), NULL
FROM raw_items
UNION
SELECT 'raw_products', load_no, line_no, sku, NULL, sku IS NOT NULL,
    json_array(name, type, price::VARCHAR, description), NULL
FROM raw_products
UNION
SELECT 'raw_stores', load_no, line_no, id, NULL, id IS NOT NULL, json_array(name, opened_at, tax_rate), NULL
FROM raw_stores
UNION
SELECT 'raw_supplies', load_no, line_no, id, sku, id IS NOT NULL AND sku IS NOT NULL,
    json_array(name, cost::VARCHAR, perishable), updated_at
FROM raw_supplies
