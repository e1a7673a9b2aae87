-- uses: converted(raw_deliveries)
SELECT count(*) AS raw_rows,
       count(*) FILTER (NOT is_first) AS duplicate_rows,
       count(*) FILTER (is_first AND fault = 'bad_time') AS bad_time_rows,
       count(*) FILTER (is_first AND fault IN ('too_short', 'too_long')) AS implausible_rows,
       count(*) FILTER (is_first AND fault IS NULL) AS clean_rows,
       clean_rows / nullif(raw_rows, 0) AS retention
FROM converted_raw_deliveries
