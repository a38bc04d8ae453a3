WITH settled AS (
    SELECT key[1] AS product_sku, lsn, op, price, epoch_ms(committed_ms) AS committed_at
    FROM typed_changes
    WHERE table_name = 'bronze_products'
    QUALIFY row_number() OVER (PARTITION BY key, lsn ORDER BY record_offset DESC) = 1
),
turns AS (
    SELECT * FROM settled
    WINDOW log AS (PARTITION BY product_sku ORDER BY lsn)
    QUALIFY op = 'd' OR lag(op, 1, 'd') OVER log = 'd' OR price IS DISTINCT FROM lag(price) OVER log
)
SELECT product_sku, lsn AS from_lsn, lead(lsn) OVER log AS to_lsn, committed_at AS valid_from,
    lead(committed_at) OVER log AS valid_to, price
FROM turns
WINDOW log AS (PARTITION BY product_sku ORDER BY lsn)
QUALIFY op <> 'd'
