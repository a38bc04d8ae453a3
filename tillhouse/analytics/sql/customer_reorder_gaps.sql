WITH gaps AS (
    SELECT customer_id,
        epoch_us(ordered_at) - epoch_us(lag(ordered_at) OVER (PARTITION BY customer_id ORDER BY ordered_at)) AS gap
    FROM bronze_orders
    WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
)
SELECT customer_id, count(*) AS gap_count, sum(gap) / count(*) / 1e6 AS mean_gap_seconds,
    median(gap) / 1e6 AS median_gap_seconds, max(gap) / 1e6 AS max_gap_seconds
FROM gaps
WHERE gap IS NOT NULL
GROUP BY customer_id
