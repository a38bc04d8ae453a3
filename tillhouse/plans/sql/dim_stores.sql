SELECT store_id, store_name, opened_at::DATE AS opened_date, strftime(opened_at, '%Y%m%d')::INT AS opened_date_id,
    * EXCLUDE (store_id, store_name, opened_at)
FROM silver_stores
