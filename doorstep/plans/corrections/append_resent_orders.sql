-- uses: clean_orders, valid_resends
WITH first_arrivals AS (
    SELECT first(seq ORDER BY export_no, seq) AS seq
    FROM delivery_resends ANTI JOIN raw_deliveries USING (order_id)
    GROUP BY order_id
)
SELECT *, 0 AS export_no FROM clean_orders
UNION ALL
SELECT * EXCLUDE (seq) FROM valid_resends SEMI JOIN first_arrivals USING (seq)
