-- Every keyed supply line with the high-water mark that its load meets. The mark only ever rises.
WITH RECURSIVE
keyed AS (SELECT * FROM raw_supplies WHERE id IS NOT NULL AND sku IS NOT NULL),
loads AS (
    SELECT load_no, lead(load_no) OVER (ORDER BY load_no) AS next_load_no
    FROM (SELECT DISTINCT load_no FROM raw_supplies)
),
marks AS (
    SELECT min(load_no) AS load_no, NULL::TIMESTAMP AS mark, true AS is_first FROM loads
    UNION ALL
    SELECT next_load_no, greatest(mark, max(updated_at)), false
    FROM (
        SELECT next_load_no, mark, updated_at
        FROM marks
        JOIN loads USING (load_no)
        LEFT JOIN keyed ON keyed.load_no = marks.load_no
            AND (is_first OR updated_at > coalesce(mark, TIMESTAMP '1900-01-01'))
        WHERE next_load_no IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, sku ORDER BY line_no DESC) = 1
    )
    GROUP BY next_load_no, mark
)
SELECT keyed.*, is_first, coalesce(mark, TIMESTAMP '1900-01-01') AS mark
FROM keyed
JOIN marks USING (load_no)
