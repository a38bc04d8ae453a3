WITH counted AS (SELECT *, count(*) OVER (PARTITION BY sku) AS baskets FROM basket_contents)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS pair_orders, a.baskets AS orders_a, b.baskets AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM basket_contents) / (a.baskets * b.baskets) AS lift
FROM counted a
JOIN counted b ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.baskets, b.baskets
HAVING count(*) >= 3
