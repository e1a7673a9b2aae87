-- The scoring frame with its features as a list.
-- uses: clean_orders, scoring_frame
SELECT order_id, city, poi_lng, poi_lat,
       [dist_m, demand_density, courier_load, hour_sin, hour_cos, dayofweek, is_weekend, is_rush,
        city_code, courier_avg_min, zone_avg_min]::DOUBLE[] AS features
FROM scoring_frame JOIN clean_orders USING (order_id)
