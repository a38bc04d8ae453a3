SELECT * FROM (VALUES
    ('bronze_customers', 'bronze', (SELECT count(*) FROM bronze_customers)),
    ('bronze_orders', 'bronze', (SELECT count(*) FROM bronze_orders)),
    ('bronze_items', 'bronze', (SELECT count(*) FROM bronze_items)),
    ('bronze_products', 'bronze', (SELECT count(*) FROM bronze_products)),
    ('bronze_stores', 'bronze', (SELECT count(*) FROM bronze_stores)),
    ('bronze_supplies', 'bronze', (SELECT count(*) FROM bronze_supplies)),
    ('silver_customers', 'silver', (SELECT count(*) FROM silver_customers)),
    ('silver_orders', 'silver', (SELECT count(*) FROM silver_orders)),
    ('silver_items', 'silver', (SELECT count(*) FROM silver_items)),
    ('silver_products', 'silver', (SELECT count(*) FROM silver_products)),
    ('silver_stores', 'silver', (SELECT count(*) FROM silver_stores)),
    ('silver_supplies', 'silver', (SELECT count(*) FROM silver_supplies)),
    ('silver_customers_products', 'silver', (SELECT count(*) FROM silver_customers_products)),
    ('silver_customer_order_items', 'silver', (SELECT count(*) FROM silver_customer_order_items)),
    ('dim_customers', 'gold', (SELECT count(*) FROM dim_customers)),
    ('dim_dates', 'gold', (SELECT count(*) FROM dim_dates)),
    ('dim_product_types', 'gold', (SELECT count(*) FROM dim_product_types)),
    ('dim_products', 'gold', (SELECT count(*) FROM dim_products)),
    ('dim_stores', 'gold', (SELECT count(*) FROM dim_stores)),
    ('dim_supplies', 'gold', (SELECT count(*) FROM dim_supplies)),
    ('fact_orders', 'gold', (SELECT count(*) FROM fact_orders)),
    ('fact_order_items', 'gold', (SELECT count(*) FROM fact_order_items)),
    ('fact_customer_products', 'gold', (SELECT count(*) FROM fact_customer_products))
) counts (model, layer, row_count)
