SELECT order_id,
    if(count(item_id) = count(price), coalesce(sum(price), 0), NULL) AS item_amount,
    round(subtotal::DECIMAL(28, 2) * tax_rate, 2)::DECIMAL(38, 2) AS expected_tax,
    subtotal <> item_amount AS subtotal_differs,
    tax_paid <> expected_tax AS tax_differs,
    order_total <> subtotal::DECIMAL(28, 2) + tax_paid AS total_differs
FROM bronze_orders
LEFT JOIN bronze_items USING (order_id)
LEFT JOIN bronze_products USING (product_sku)
LEFT JOIN bronze_stores USING (store_id)
GROUP BY order_id, subtotal, tax_paid, order_total, tax_rate
HAVING subtotal_differs OR tax_differs OR total_differs
