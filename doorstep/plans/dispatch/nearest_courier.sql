-- uses: converted(untimed_open_orders)
WITH near AS (
    SELECT order_id, report.delivery_user_id,
           sqrt((poi_lng - lng) ** 2 + (poi_lat - lat) ** 2) AS metres
    FROM converted_untimed_open_orders
    LEFT JOIN (FROM courier_reports WHERE isfinite(lng) AND isfinite(lat)) AS report
        ON time_bucket(INTERVAL 15 MINUTE, receipt_dt)
               = time_bucket(INTERVAL 15 MINUTE, reported_at)
       AND abs(floor(poi_lat / 700) - floor(lat / 700)) <= 2
       AND abs(floor(poi_lng / 700) - floor(lng / 700)) <= 2
)
SELECT order_id, count(DISTINCT delivery_user_id) AS couriers,
       first(delivery_user_id ORDER BY metres, delivery_user_id) AS nearest_user_id,
       min(metres) / 250 AS travel_minutes
FROM near
GROUP BY order_id
