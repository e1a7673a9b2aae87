-- uses: clean_orders, valid_resends
SELECT *, 0 AS export_no FROM clean_orders ANTI JOIN valid_resends USING (order_id)
UNION ALL
SELECT * EXCLUDE (seq)
FROM valid_resends
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY export_no DESC, seq DESC) = 1
