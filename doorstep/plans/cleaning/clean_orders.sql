-- uses: converted(raw_deliveries)
SELECT order_id, city, delivery_user_id, poi_lng, poi_lat, receipt_lng, receipt_lat,
       aoi_id, from_dipan_id, typecode, receipt_dt, sign_dt, delivery_minutes, ds
FROM converted_raw_deliveries
WHERE is_first AND fault IS NULL
