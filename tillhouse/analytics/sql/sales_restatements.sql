-- The whole order table just before and just after each load, compared.
WITH moments AS (SELECT DISTINCT load_no, unnest([0, 1]) AS is_after FROM raw_orders),
stored AS (
    SELECT moments.load_no, is_after, store_id, ordered_at::DATE AS order_date, order_total
    FROM moments
    JOIN raw_orders ON raw_orders.load_no < moments.load_no::BIGINT + is_after
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY moments.load_no, is_after, id ORDER BY raw_orders.load_no DESC, line_no DESC
    ) = 1
),
figures AS (
    SELECT load_no, store_id, order_date,
        count(*) FILTER (is_after = 0) AS old_order_count,
        count(*) FILTER (is_after = 1) AS new_order_count,
        ifnull(sum(order_total) FILTER (is_after = 0), 0) AS old_sales_amount,
        ifnull(sum(order_total) FILTER (is_after = 1), 0) AS new_sales_amount
    FROM stored
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM figures
QUALIFY sum(old_order_count) OVER (PARTITION BY load_no, order_date) > 0
    AND (old_order_count <> new_order_count OR old_sales_amount <> new_sales_amount)
