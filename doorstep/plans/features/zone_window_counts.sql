-- uses: order_features
SELECT zone, time_window, count(*) AS n_orders
FROM order_features
WHERE zone IS NOT NULL
GROUP BY zone, time_window
