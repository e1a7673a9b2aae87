-- uses: eta_predictions
WITH train AS (SELECT * FROM eta_predictions WHERE NOT is_test)
SELECT (SELECT count(*) FROM train) AS train_rows, count(*) AS test_rows,
       avg(abs(delivery_minutes - p50)) AS mae,
       avg(abs(delivery_minutes - (SELECT avg(delivery_minutes) FROM train))) AS baseline_mae,
       1 - avg(abs(delivery_minutes - p50)) / nullif(
           avg(abs(delivery_minutes - (SELECT avg(delivery_minutes) FROM train))), 0)
           AS improvement,
       avg((delivery_minutes <= p10)::INTEGER) AS p10_coverage,
       avg((delivery_minutes <= p90)::INTEGER) AS p90_coverage,
       avg((delivery_minutes BETWEEN p10 AND p90)::INTEGER) AS band_share,
       avg(p90 - p10) AS band_width, count(*) FILTER (is_crossed) AS crossed_rows
FROM eta_predictions
WHERE is_test
