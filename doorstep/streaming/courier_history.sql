-- uses: order_features
WITH orders AS (
    SELECT *, max(time_window) OVER (PARTITION BY delivery_user_id) AS latest_window
    FROM order_features
    WHERE delivery_user_id IS NOT NULL
)
SELECT delivery_user_id, count(*) AS n_orders, avg(delivery_minutes) AS courier_avg_min,
       latest_window, count(*) FILTER (time_window = latest_window) AS latest_load
FROM orders
GROUP BY delivery_user_id, latest_window
