-- Every test order once per feature, with that feature taken from the next order in draw order.
-- uses: model_inputs, feature_names
WITH neighbours AS (
    SELECT delivery_minutes, features AS own,
           coalesce(lead(features) OVER drawn, first(features) OVER drawn) AS next
    FROM model_inputs
    WHERE is_test
    WINDOW drawn AS (ORDER BY md5(order_id || ':42'), order_id)
)
SELECT feature, delivery_minutes,
       list_transform(range(11), lambda k: if(k = feature_no, next[k + 1], own[k + 1])) AS features
FROM neighbours, feature_names
