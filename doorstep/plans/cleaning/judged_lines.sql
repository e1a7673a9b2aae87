-- Every export line with its outcome and its fields as text.
WITH split AS (
    SELECT *,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){15}') AS has_shape,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
           ) AS unquoted
    FROM export_lines
), texts AS (
    SELECT *,
           list_transform(unquoted, lambda field: if(
               field IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null',
                         'None', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND',
                         '1.#QNAN', '-1.#QNAN'),
               NULL, field)) AS fields
    FROM split
)
SELECT seq, file_name, fields,
       CASE WHEN line = '' OR starts_with(line, 'order_id,') THEN 'skipped'
            WHEN NOT has_shape THEN 'bad_shape'
            WHEN len(list_filter([fields[1], fields[3], fields[15]], lambda x: x IS NOT NULL
                     AND (NOT regexp_full_match(x, '[+-]?[0-9]+')
                          OR try_cast(x AS BIGINT) IS NULL))) > 0
              OR (fields[15] IS NOT NULL AND try_cast(fields[15] AS INTEGER) IS NULL)
              OR len(list_filter(fields[4:9], lambda x: x IS NOT NULL
                     AND (NOT regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                          OR NOT coalesce(isfinite(try_cast(x AS DOUBLE)), false)))) > 0
                THEN 'bad_number'
            WHEN fields[1] IS NULL THEN 'no_order_id'
            ELSE 'accepted' END AS outcome
FROM texts
