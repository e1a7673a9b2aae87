-- uses: eta_empirical, clean_orders
WITH judged AS (
    SELECT ds, abs(predicted.delivery_minutes - p50) AS error,
           p10 - predicted.delivery_minutes > 1e-9 AS is_early,
           predicted.delivery_minutes - p90 > 1e-9 AS is_late
    FROM eta_empirical AS predicted JOIN clean_orders USING (order_id)
)
SELECT ds, count(*) AS test_rows, avg(error) AS mae, count(*) FILTER (is_early) AS early_orders,
       count(*) FILTER (is_late) AS late_orders,
       avg((NOT is_early AND NOT is_late)::INTEGER) AS band_share
FROM judged
GROUP BY ds
