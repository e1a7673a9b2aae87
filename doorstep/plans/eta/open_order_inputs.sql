-- Every open order with its place, its quarter hour and its features as a list.
-- uses: converted(untimed_open_orders), order_features
WITH placed AS (
    SELECT *, floor(poi_lat / 700)::BIGINT || '_' || floor(poi_lng / 700)::BIGINT AS zone,
           time_bucket(INTERVAL 15 MINUTE, receipt_dt) AS time_window, hour(receipt_dt) AS hour
    FROM converted_untimed_open_orders
), cities AS (
    SELECT city, row_number() OVER (ORDER BY city NULLS LAST) - 1 AS code
    FROM order_features GROUP BY city
), couriers AS (
    SELECT delivery_user_id, avg(delivery_minutes) AS minutes FROM order_features GROUP BY ALL
), zones AS (
    SELECT zone, avg(delivery_minutes) AS minutes FROM order_features GROUP BY ALL
), overall AS (
    SELECT avg(delivery_minutes) AS minutes FROM order_features
)
SELECT order_id, round_id, zone, time_window, poi_lng, poi_lat,
       [sqrt((poi_lng - receipt_lng) ** 2 + (poi_lat - receipt_lat) ** 2),
        nullif(count(zone || hour) OVER (PARTITION BY zone, time_window), 0),
        nullif(count(delivery_user_id::VARCHAR || hour)
                   OVER (PARTITION BY delivery_user_id, time_window), 0),
        round(sin(2 * pi() * hour / 24), 9), round(cos(2 * pi() * hour / 24), 9),
        isodow(receipt_dt) - 1, (isodow(receipt_dt) >= 6)::INTEGER,
        (hour IN (11, 12, 13, 17, 18, 19))::INTEGER, coalesce(cities.code, -1),
        coalesce(couriers.minutes, overall.minutes),
        coalesce(zones.minutes, overall.minutes)]::DOUBLE[] AS features
FROM placed
LEFT JOIN cities USING (city)
LEFT JOIN couriers USING (delivery_user_id)
LEFT JOIN zones USING (zone)
CROSS JOIN overall
