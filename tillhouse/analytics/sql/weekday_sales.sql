SELECT year_number, quarter_number, day_of_week, day_name, count(DISTINCT date_day) AS trading_days,
    count(*) AS order_count, coalesce(sum(order_total), 0) AS sales_amount,
    (sales_amount * 100)::DOUBLE / (trading_days * 100) AS avg_daily_sales
FROM bronze_orders
JOIN dim_dates ON date_day = ordered_at::DATE
GROUP BY year_number, quarter_number, day_of_week, day_name
