-- uses: feature_names
WITH splits AS (
    SELECT unnest(split_feature) AS feature_no, unnest(split_gain) AS split_gain
    FROM eta_trees
    WHERE model_name = 'p50'
), features AS (
    SELECT feature_no, feature, coalesce(sum(split_gain), 0) AS gain, count(split_gain) AS splits
    FROM feature_names LEFT JOIN splits USING (feature_no)
    GROUP BY feature_no, feature
)
SELECT feature, gain, splits,
       round_even(100 * gain / nullif(sum(gain) OVER (), 0), 1) AS gain_pct,
       (row_number() OVER (ORDER BY gain DESC, feature_no))::INTEGER AS gain_rank
FROM features
