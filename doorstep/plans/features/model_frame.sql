-- uses: order_features, train_test_split
SELECT order_id, is_test, delivery_minutes, dist_m, demand_density,
       nullif(count(delivery_user_id) OVER (PARTITION BY delivery_user_id, time_window), 0)
           AS courier_load,
       round(sin(2 * pi() * hour / 24), 9) + 0 AS hour_sin,
       round(cos(2 * pi() * hour / 24), 9) + 0 AS hour_cos,
       dayofweek, is_weekend, is_rush,
       if(city IS NULL, -1, dense_rank() OVER (ORDER BY city NULLS LAST) - 1)::INTEGER AS city_code,
       coalesce(avg(delivery_minutes) FILTER (NOT is_test AND delivery_user_id IS NOT NULL)
                    OVER (PARTITION BY delivery_user_id),
                avg(delivery_minutes) FILTER (NOT is_test) OVER ()) AS courier_avg_min,
       coalesce(avg(delivery_minutes) FILTER (NOT is_test AND zone IS NOT NULL)
                    OVER (PARTITION BY zone),
                avg(delivery_minutes) FILTER (NOT is_test) OVER ()) AS zone_avg_min
FROM order_features JOIN train_test_split USING (order_id)
