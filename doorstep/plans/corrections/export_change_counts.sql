-- uses: clean_orders, valid_resends
WITH versions AS (
    SELECT order_id, export_no, struct_pack(*COLUMNS(* EXCLUDE (export_no, seq))) AS version
    FROM (FROM valid_resends UNION ALL BY NAME FROM clean_orders)
    QUALIFY row_number() OVER (PARTITION BY order_id, export_no ORDER BY seq DESC) = 1
), compared AS (
    SELECT *, lag(version) OVER (PARTITION BY order_id ORDER BY export_no NULLS FIRST) AS stored
    FROM versions
), kinds AS (
    SELECT export_no, 'sent' AS kind FROM delivery_resends
    UNION ALL
    SELECT export_no, 'valid' FROM valid_resends
    UNION ALL
    SELECT export_no, CASE WHEN stored IS NULL THEN 'inserted'
                           WHEN stored IS DISTINCT FROM version THEN 'updated'
                           ELSE 'unchanged' END
    FROM compared WHERE export_no IS NOT NULL
)
SELECT export_no, count(*) FILTER (kind = 'sent') AS n_rows,
       n_rows - count(*) FILTER (kind = 'valid') AS rejected,
       count(*) FILTER (kind = 'valid') - count(*) FILTER (kind NOT IN ('sent', 'valid'))
           AS superseded,
       count(*) FILTER (kind = 'inserted') AS inserted,
       count(*) FILTER (kind = 'updated') AS updated,
       count(*) FILTER (kind = 'unchanged') AS unchanged,
       ((SELECT count(*) FROM clean_orders)
           + sum(count(*) FILTER (kind = 'inserted')) OVER (ORDER BY export_no))::BIGINT
           AS table_rows
FROM kinds
GROUP BY export_no
