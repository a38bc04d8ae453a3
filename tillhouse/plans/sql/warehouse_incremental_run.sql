WITH runs AS (SELECT DISTINCT load_no AS run FROM delivered_lines),
run_customers AS (
    SELECT DISTINCT run, id FROM raw_customers JOIN runs ON load_no <= run WHERE id IS NOT NULL
),
run_orders AS (
    SELECT * FROM raw_orders JOIN runs ON load_no <= run WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run, id ORDER BY load_no DESC, line_no DESC) = 1
),
run_items AS (
    SELECT * FROM raw_items JOIN runs ON load_no <= run WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run, id ORDER BY load_no DESC, line_no DESC) = 1
),
run_products AS (
    SELECT * FROM raw_products JOIN runs ON load_no <= run WHERE sku IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run, sku ORDER BY load_no DESC, line_no DESC) = 1
),
run_supplies AS (
    SELECT * FROM supply_lines_with_mark JOIN runs ON load_no <= run
    WHERE load_no = (SELECT min(run) FROM runs) OR updated_at > mark
    QUALIFY row_number() OVER (PARTITION BY run, id, sku ORDER BY load_no DESC, line_no DESC) = 1
),
high_value AS (
    SELECT c.run FROM run_customers c JOIN run_orders o ON o.run = c.run AND o.customer = c.id
    GROUP BY c.run, c.id
    HAVING sum(order_total) >= 5000
)
SELECT run AS load_no,
    (SELECT count(*) FROM run_customers WHERE run = runs.run) AS customer_count,
    (SELECT count(*) FROM run_orders WHERE run = runs.run) AS order_count,
    (SELECT count(*) FROM run_items WHERE run = runs.run) AS item_count,
    (SELECT count(*) FROM run_supplies WHERE run = runs.run) AS supply_count,
    (SELECT count(*) FROM high_value WHERE run = runs.run) AS high_value_customers,
    (SELECT coalesce(sum(order_total), 0) FROM run_orders WHERE run = runs.run) AS order_amount,
    (SELECT coalesce(sum(price), 0) FROM run_items JOIN run_products USING (run, sku) WHERE run = runs.run)
        AS item_revenue,
    (SELECT coalesce(sum(cost), 0) FROM run_supplies WHERE run = runs.run) AS supply_cost
FROM runs
