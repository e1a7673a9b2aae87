-- The model features with the numbers that saved trees give them.
SELECT unnest(range(11)) AS feature_no,
       unnest(['dist_m', 'demand_density', 'courier_load', 'hour_sin', 'hour_cos', 'dayofweek',
               'is_weekend', 'is_rush', 'city_code', 'courier_avg_min', 'zone_avg_min']) AS feature
