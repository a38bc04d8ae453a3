SELECT item_id, order_id, customer_id, product_sku, strftime(ordered_at, '%Y%m%d')::INT AS order_date_id, ordered_at,
    item_number_in_order, items_in_order, 1 AS quantity, item_price, item_price AS item_revenue
FROM silver_items
