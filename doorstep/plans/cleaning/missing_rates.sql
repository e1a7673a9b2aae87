-- uses: column_presence
WITH shares AS (
    SELECT *, table_rows - present_rows AS missing_rows,
           missing_rows * 10000 // nullif(table_rows, 0) AS whole,
           missing_rows * 10000 % nullif(table_rows, 0) AS rest
    FROM column_presence
    WHERE column_name <> 'seq'
)
SELECT column_name, missing_rows,
       (whole + (2 * rest + whole % 2 > table_rows)::INTEGER) / 10000 AS missing_rate,
       present_rows = 0 AS is_empty
FROM shares
