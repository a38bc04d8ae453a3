SELECT table_name, 'shop.shop_bronze.' || table_name AS topic, key_names FROM (VALUES
    ('bronze_customers', ['customer_id']),
    ('bronze_orders', ['order_id']),
    ('bronze_items', ['item_id']),
    ('bronze_products', ['product_sku']),
    ('bronze_stores', ['store_id']),
    ('bronze_supplies', ['supply_id', 'product_sku'])
) listed (table_name, key_names)
