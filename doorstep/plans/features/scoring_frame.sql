-- uses: order_features, model_frame
SELECT order_id, delivery_user_id, zone,
       frame.* EXCLUDE (order_id, is_test, delivery_minutes, courier_avg_min, zone_avg_min),
       if(delivery_user_id IS NULL, avg(frame.delivery_minutes) OVER (),
          avg(frame.delivery_minutes) OVER (PARTITION BY delivery_user_id)) AS courier_avg_min,
       if(zone IS NULL, avg(frame.delivery_minutes) OVER (),
          avg(frame.delivery_minutes) OVER (PARTITION BY zone)) AS zone_avg_min
FROM model_frame AS frame JOIN order_features USING (order_id)
