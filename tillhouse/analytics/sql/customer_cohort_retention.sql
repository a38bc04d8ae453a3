WITH dated AS (
    SELECT *, date_trunc('month', min(ordered_at) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM bronze_orders
    JOIN bronze_customers USING (customer_id)
    WHERE ordered_at IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, ordered_at::DATE)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    coalesce(sum(order_total), 0) AS sales_amount
FROM dated
JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
