-- uses: clean_orders
WITH placed AS (
    SELECT *,
           floor(poi_lat / 700)::BIGINT || '_' || floor(poi_lng / 700)::BIGINT AS zone,
           floor(poi_lat / 200)::BIGINT || '_' || floor(poi_lng / 200)::BIGINT AS zone_fine,
           sqrt((poi_lng - receipt_lng) ** 2 + (poi_lat - receipt_lat) ** 2) AS dist_m,
           hour(receipt_dt)::INTEGER AS hour,
           (isodow(receipt_dt) - 1)::INTEGER AS dayofweek,
           (isodow(receipt_dt) >= 6)::INTEGER AS is_weekend,
           (hour(receipt_dt) IN (11, 12, 13, 17, 18, 19))::INTEGER AS is_rush,
           time_bucket(INTERVAL 15 MINUTE, receipt_dt) AS time_window
    FROM clean_orders
)
SELECT *, if(zone IS NULL, NULL, count(*) OVER (PARTITION BY zone, time_window)) AS demand_density
FROM placed
