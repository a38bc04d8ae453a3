SELECT DISTINCT strftime(moment, '%Y%m%d')::INT AS date_id, moment::DATE AS date_day,
    year(moment)::INT AS year_number, quarter(moment)::INT AS quarter_number, month(moment)::INT AS month_number,
    day(moment)::INT AS day_of_month, isodow(moment)::INT AS day_of_week,
    rpad(dayname(moment), 9, ' ') AS day_name, rpad(monthname(moment), 9, ' ') AS month_name
FROM (SELECT ordered_at AS moment FROM bronze_orders UNION ALL SELECT opened_at FROM bronze_stores)
WHERE moment IS NOT NULL
