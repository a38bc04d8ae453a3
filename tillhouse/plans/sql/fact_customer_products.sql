SELECT * EXCLUDE (customer_name, product_name) FROM silver_customers_products
