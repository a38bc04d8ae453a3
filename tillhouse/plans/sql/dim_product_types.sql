SELECT DISTINCT md5(label) AS product_type_id, label AS product_type, mean_price AS avg_price_in_product_type
FROM (
    SELECT ifnull(product_type, 'unknown') AS label, avg(price) AS mean_price FROM bronze_products GROUP BY product_type
)
