-- The model frame with its features as a list.
-- uses: model_frame
SELECT order_id, is_test, delivery_minutes,
       [dist_m, demand_density, courier_load, hour_sin, hour_cos, dayofweek, is_weekend, is_rush,
        city_code, courier_avg_min, zone_avg_min]::DOUBLE[] AS features
FROM model_frame
