-- The resent rows that pass the time and duration rules, as clean orders.
-- uses: converted(delivery_resends)
SELECT order_id, city, delivery_user_id, poi_lng, poi_lat, receipt_lng, receipt_lat,
       aoi_id, from_dipan_id, typecode, receipt_dt, sign_dt, delivery_minutes, ds, export_no, seq
FROM converted_delivery_resends
WHERE fault IS NULL
