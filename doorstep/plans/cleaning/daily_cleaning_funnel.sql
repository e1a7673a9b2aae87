-- uses: converted(raw_deliveries)
SELECT ds, city, count(*) AS raw_rows,
       count(*) FILTER (NOT is_first) AS duplicate_rows,
       count(*) FILTER (is_first AND fault = 'bad_time') AS bad_time_rows,
       count(*) FILTER (is_first AND fault = 'too_short') AS too_short_rows,
       count(*) FILTER (is_first AND fault = 'too_long') AS too_long_rows,
       count(*) FILTER (is_first AND fault IS NULL) AS clean_rows,
       clean_rows / raw_rows AS retention
FROM converted_raw_deliveries
GROUP BY ds, city
