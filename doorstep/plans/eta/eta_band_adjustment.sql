-- uses: eta_predictions, train_test_split
WITH misses AS (
    SELECT order_id, bucket, p10, p90,
           greatest(p10 - delivery_minutes, delivery_minutes - p90) AS miss
    FROM eta_predictions JOIN train_test_split USING (order_id)
), calibration AS (
    SELECT coalesce(list(miss ORDER BY miss)[least(ceil(4 * (count(*) + 1) / 5)::BIGINT, count(*))],
                    0) AS margin
    FROM misses
    WHERE bucket < 10
)
SELECT order_id, margin, p10 - margin AS band_low, p90 + margin AS band_high,
       miss <= 0 AS was_inside, miss <= margin + 1e-9 AS is_inside
FROM misses, calibration
WHERE bucket BETWEEN 10 AND 19
