-- uses: eta_predictions, eta_empirical
WITH bands AS (
    SELECT 'saved' AS method, delivery_minutes, [p10, p50, p90] AS band
    FROM eta_predictions WHERE is_test
    UNION ALL
    SELECT 'empirical', delivery_minutes, [p10, p50, p90] FROM eta_empirical
    UNION ALL
    SELECT 'constant', delivery_minutes,
           (SELECT quantile_cont(delivery_minutes, [0.1, 0.5, 0.9])
            FROM eta_predictions WHERE NOT is_test)
    FROM eta_empirical
), predictions AS (
    SELECT method, quantile_pct, quantile_pct / 100 AS q, delivery_minutes AS y, band[place] AS p
    FROM (VALUES ('saved'), ('empirical'), ('constant')) AS methods(method)
    CROSS JOIN (VALUES (1, 10), (2, 50), (3, 90)) AS quantiles(place, quantile_pct)
    LEFT JOIN bands USING (method)
)
SELECT method, quantile_pct, count(y) AS test_rows,
       avg(if(y >= p, q * (y - p), (1 - q) * (p - y))) AS pinball_loss,
       avg((y <= p + 1e-9)::INTEGER) AS coverage
FROM predictions
GROUP BY method, quantile_pct
