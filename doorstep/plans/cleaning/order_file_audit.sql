-- uses: judged_lines
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'bad_shape') AS bad_shape,
       count(*) FILTER (outcome = 'bad_number') AS bad_number,
       count(*) FILTER (outcome = 'no_order_id') AS no_order_id,
       count(*) FILTER (outcome = 'accepted') AS accepted
FROM judged_lines
GROUP BY file_name
