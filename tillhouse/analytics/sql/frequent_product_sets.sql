WITH RECURSIVE occurrences AS (
    SELECT order_id, [sku] AS skus FROM basket_contents QUALIFY count(*) OVER (PARTITION BY sku) >= 20
    UNION ALL
    SELECT o.order_id, list_append(o.skus, b.sku)
    FROM occurrences o
    JOIN basket_contents b ON b.order_id = o.order_id AND b.sku > o.skus[-1]
    QUALIFY count(*) OVER (PARTITION BY o.skus, b.sku) >= 20
)
SELECT skus, len(skus)::INT AS set_size, count(*) AS order_count FROM occurrences GROUP BY skus
