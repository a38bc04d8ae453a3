SELECT product_sku, product_name, md5(ifnull(product_type, 'unknown')) AS product_type_id,
    * EXCLUDE (product_sku, product_name, product_type, avg_price_in_product_type)
FROM silver_products
