-- uses: order_features
WITH events AS (
    SELECT order_id, delivery_user_id, zone, receipt_dt AS moment, NULL AS minutes
    FROM order_features
    UNION ALL
    SELECT NULL, delivery_user_id, zone, sign_dt + INTERVAL 1 MILLISECOND, delivery_minutes
    FROM order_features
), known AS (
    SELECT order_id, avg(minutes) OVER (ORDER BY moment) AS overall,
           count(minutes) FILTER (delivery_user_id IS NOT NULL) OVER courier AS courier_orders,
           avg(minutes) FILTER (delivery_user_id IS NOT NULL) OVER courier AS courier_mean,
           count(minutes) FILTER (zone IS NOT NULL) OVER area AS zone_orders,
           avg(minutes) FILTER (zone IS NOT NULL) OVER area AS zone_mean
    FROM events
    WINDOW courier AS (PARTITION BY delivery_user_id ORDER BY moment),
           area AS (PARTITION BY zone ORDER BY moment)
)
SELECT order_id, receipt_dt, courier_orders, coalesce(courier_mean, overall) AS courier_avg_min,
       zone_orders, coalesce(zone_mean, overall) AS zone_avg_min,
       nullif(count(delivery_user_id) OVER (PARTITION BY delivery_user_id, time_window
                                            ORDER BY receipt_dt), 0) AS load_so_far,
       nullif(count(zone) OVER (PARTITION BY zone, time_window ORDER BY receipt_dt), 0)
           AS density_so_far
FROM order_features JOIN known USING (order_id)
