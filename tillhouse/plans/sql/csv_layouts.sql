SELECT * FROM (VALUES
    ('raw_customers.csv', 'id,name', ['text', 'text']),
    ('raw_orders.csv', 'id,customer,ordered_at,store_id,subtotal,tax_paid,order_total',
        ['text', 'text', 'time', 'text', 'amount', 'amount', 'amount']),
    ('raw_items.csv', 'id,order_id,sku', ['text', 'text', 'text']),
    ('raw_products.csv', 'sku,name,type,price,description', ['text', 'text', 'text', 'amount', 'text']),
    ('raw_stores.csv', 'id,name,opened_at,tax_rate', ['text', 'text', 'time', 'rate']),
    ('raw_supplies.csv', 'id,name,cost,perishable,sku,updated_at', ['text', 'text', 'amount', 'flag', 'text', 'time'])
) layouts (file_name, header, forms)
