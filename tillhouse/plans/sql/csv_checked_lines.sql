-- Every data line with its unquoted fields and its fault, if it has one.
WITH split AS (
    SELECT DISTINCT file_name, line_no, line, header, forms,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') AS is_record,
        [
            nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM csv_lines
    JOIN csv_layouts USING (file_name)
    WHERE line NOT IN ('', header)
),
checked AS (
    SELECT *, if(is_record AND len(fields) = len(forms), string_split(header, ',')[list_position([
        CASE forms[i]
            WHEN 'amount' THEN regexp_full_match(fields[i], '-?\d{1,16}(\.\d{1,2})?')
            WHEN 'rate' THEN regexp_full_match(fields[i], '-?\d{1,5}(\.\d{1,4})?')
            WHEN 'flag' THEN lower(fields[i]) IN ('true', 'false', 't', 'f')
            WHEN 'time' THEN regexp_full_match(fields[i], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?')
                AND ifnull(strftime(try_cast(fields[i] AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S'), '') = fields[i][:19]
        END FOR i IN range(1, len(forms) + 1)
    ], false)], NULL) AS column_name
    FROM split
)
SELECT file_name, line_no, line, fields, column_name,
    CASE WHEN NOT is_record THEN 'quoting' WHEN len(fields) <> len(forms) THEN 'field_count'
        WHEN column_name IS NOT NULL THEN 'bad_value' END AS reason
FROM checked
