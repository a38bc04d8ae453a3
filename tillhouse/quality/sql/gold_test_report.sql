SELECT *, failures = 0 AS passed FROM (VALUES
    ('dim_customers', 'customer_id', 'not_null',
        (SELECT count(*) FROM dim_customers WHERE customer_id IS NULL)),
    ('dim_customers', 'customer_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM dim_customers GROUP BY customer_id HAVING count(customer_id) > 1))),
    ('dim_dates', 'date_id', 'not_null',
        (SELECT count(*) FROM dim_dates WHERE date_id IS NULL)),
    ('dim_dates', 'date_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM dim_dates GROUP BY date_id HAVING count(date_id) > 1))),
    ('dim_product_types', 'product_type_id', 'not_null',
        (SELECT count(*) FROM dim_product_types WHERE product_type_id IS NULL)),
    ('dim_product_types', 'product_type_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM dim_product_types
            GROUP BY product_type_id HAVING count(product_type_id) > 1))),
    ('dim_products', 'product_sku', 'not_null',
        (SELECT count(*) FROM dim_products WHERE product_sku IS NULL)),
    ('dim_products', 'product_sku', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM dim_products GROUP BY product_sku HAVING count(product_sku) > 1))),
    ('dim_stores', 'store_id', 'not_null',
        (SELECT count(*) FROM dim_stores WHERE store_id IS NULL)),
    ('dim_stores', 'store_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM dim_stores GROUP BY store_id HAVING count(store_id) > 1))),
    ('dim_supplies', 'supply_key', 'not_null',
        (SELECT count(*) FROM dim_supplies WHERE supply_key IS NULL)),
    ('dim_supplies', 'supply_key', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM dim_supplies GROUP BY supply_key HAVING count(supply_key) > 1))),
    ('fact_orders', 'order_id', 'not_null',
        (SELECT count(*) FROM fact_orders WHERE order_id IS NULL)),
    ('fact_orders', 'order_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM fact_orders GROUP BY order_id HAVING count(order_id) > 1))),
    ('fact_order_items', 'item_id', 'not_null',
        (SELECT count(*) FROM fact_order_items WHERE item_id IS NULL)),
    ('fact_order_items', 'item_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM fact_order_items GROUP BY item_id HAVING count(item_id) > 1))),
    ('dim_products', 'product_type_id', 'relationships',
        (SELECT count(product_type_id) FROM dim_products ANTI JOIN dim_product_types USING (product_type_id))),
    ('dim_stores', 'opened_date_id', 'relationships',
        (SELECT count(opened_date_id) FROM dim_stores ANTI JOIN dim_dates ON opened_date_id = date_id)),
    ('dim_supplies', 'product_sku', 'relationships',
        (SELECT count(product_sku) FROM dim_supplies ANTI JOIN dim_products USING (product_sku))),
    ('fact_orders', 'customer_id', 'relationships',
        (SELECT count(customer_id) FROM fact_orders ANTI JOIN dim_customers USING (customer_id))),
    ('fact_orders', 'store_id', 'relationships',
        (SELECT count(store_id) FROM fact_orders ANTI JOIN dim_stores USING (store_id))),
    ('fact_orders', 'order_date_id', 'relationships',
        (SELECT count(order_date_id) FROM fact_orders ANTI JOIN dim_dates ON order_date_id = date_id)),
    ('fact_order_items', 'order_id', 'relationships',
        (SELECT count(order_id) FROM fact_order_items ANTI JOIN fact_orders USING (order_id))),
    ('fact_order_items', 'customer_id', 'relationships',
        (SELECT count(customer_id) FROM fact_order_items ANTI JOIN dim_customers USING (customer_id))),
    ('fact_order_items', 'product_sku', 'relationships',
        (SELECT count(product_sku) FROM fact_order_items ANTI JOIN dim_products USING (product_sku))),
    ('fact_order_items', 'order_date_id', 'relationships',
        (SELECT count(order_date_id) FROM fact_order_items ANTI JOIN dim_dates ON order_date_id = date_id))
) tests (model, column_name, test, failures)
