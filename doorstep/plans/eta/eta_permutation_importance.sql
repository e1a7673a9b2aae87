-- uses: scored(scrambled_inputs), eta_metrics, feature_names
SELECT feature, mae AS base_mae, avg(abs(delivery_minutes - p50)) AS scrambled_mae,
       scrambled_mae / nullif(mae, 0) AS error_ratio
FROM feature_names LEFT JOIN scored_scrambled_inputs USING (feature), eta_metrics
GROUP BY feature, mae
