-- uses: column_presence
SELECT column_name, (row_number() OVER (ORDER BY place))::INTEGER AS column_no,
       present_rows, table_rows
FROM column_presence
WHERE present_rows > 0 OR column_name = 'seq'
