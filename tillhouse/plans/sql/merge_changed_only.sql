WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, load_no, row_key, product_sku ORDER BY line_no DESC) AS place
    FROM delivered_lines
),
compared AS (
    SELECT *, lag(content) OVER (PARTITION BY table_name, row_key, product_sku, place ORDER BY load_no) AS stored
    FROM placed
),
outcomes AS (
    SELECT table_name, load_no,
        CASE WHEN NOT has_key THEN 'refused' WHEN place > 1 THEN 'superseded' WHEN stored IS NULL THEN 'inserted'
            WHEN stored <> content THEN 'changed' ELSE 'unchanged' END AS outcome
    FROM compared
)
SELECT table_name, load_no,
    count(*) FILTER (outcome = 'refused') AS refused,
    count(*) FILTER (outcome = 'superseded') AS superseded,
    count(*) FILTER (outcome = 'inserted') AS inserted,
    count(*) FILTER (outcome = 'changed') AS changed,
    count(*) FILTER (outcome = 'unchanged') AS unchanged,
    (sum(inserted) OVER (PARTITION BY table_name ORDER BY load_no))::BIGINT AS stored_rows
FROM outcomes
GROUP BY table_name, load_no
