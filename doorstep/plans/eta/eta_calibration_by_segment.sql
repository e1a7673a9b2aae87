-- uses: order_features, eta_predictions
WITH segments AS (
    SELECT predicted.*, unnest(['city', 'hour', 'ds', 'from_dipan_id']) AS dimension,
           unnest([city, hour::VARCHAR, ds::VARCHAR, from_dipan_id]) AS segment
    FROM eta_predictions AS predicted JOIN order_features USING (order_id)
    WHERE is_test
)
SELECT dimension, segment, count(*) AS test_rows, avg(abs(delivery_minutes - p50)) AS mae,
       avg((delivery_minutes <= p10)::INTEGER) AS p10_coverage,
       avg((delivery_minutes <= p90)::INTEGER) AS p90_coverage,
       avg((delivery_minutes BETWEEN p10 AND p90)::INTEGER) AS band_share,
       avg(p90 - p10) AS band_width
FROM segments
GROUP BY dimension, segment
