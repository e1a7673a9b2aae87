-- uses: eta_predictions, clean_orders
WITH overruns AS (
    SELECT delivery_user_id, order_id, predicted.delivery_minutes - p90 AS overrun
    FROM eta_predictions AS predicted JOIN clean_orders USING (order_id)
    WHERE is_test AND delivery_user_id IS NOT NULL
)
SELECT delivery_user_id, count(*) AS test_rows, count(*) FILTER (overrun > 0) AS late_orders,
       late_orders / test_rows AS late_share, avg(overrun) FILTER (overrun > 0) AS mean_overrun,
       first(order_id ORDER BY overrun DESC, order_id) FILTER (overrun > 0) AS worst_order_id
FROM overruns
GROUP BY delivery_user_id
