-- uses: order_features
SELECT delivery_user_id, time_window, count(*) AS courier_load, count(DISTINCT zone) AS zones
FROM order_features
WHERE delivery_user_id IS NOT NULL
GROUP BY delivery_user_id, time_window
