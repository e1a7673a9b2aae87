-- uses: converted(raw_deliveries)
SELECT order_id, count(*) AS copies, min(seq) AS kept_seq,
       count(DISTINCT (from_city_name, delivery_user_id, poi_lng, poi_lat, receipt_lng,
                       receipt_lat, sign_lng, sign_lat, aoi_id, from_dipan_id, typecode,
                       receipt_time, sign_time, ds)) AS versions,
       concat_ws(',',
           if(count(DISTINCT [from_city_name]) > 1, 'from_city_name', NULL),
           if(count(DISTINCT [delivery_user_id]) > 1, 'delivery_user_id', NULL),
           if(count(DISTINCT [poi_lng]) > 1, 'poi_lng', NULL),
           if(count(DISTINCT [poi_lat]) > 1, 'poi_lat', NULL),
           if(count(DISTINCT [receipt_lng]) > 1, 'receipt_lng', NULL),
           if(count(DISTINCT [receipt_lat]) > 1, 'receipt_lat', NULL),
           if(count(DISTINCT [sign_lng]) > 1, 'sign_lng', NULL),
           if(count(DISTINCT [sign_lat]) > 1, 'sign_lat', NULL),
           if(count(DISTINCT [aoi_id]) > 1, 'aoi_id', NULL),
           if(count(DISTINCT [from_dipan_id]) > 1, 'from_dipan_id', NULL),
           if(count(DISTINCT [typecode]) > 1, 'typecode', NULL),
           if(count(DISTINCT [receipt_time]) > 1, 'receipt_time', NULL),
           if(count(DISTINCT [sign_time]) > 1, 'sign_time', NULL),
           if(count(DISTINCT [ds]) > 1, 'ds', NULL)) AS differing_columns,
       bool_or(is_first AND fault IS NOT NULL) AND bool_or(fault IS NULL) AS usable_copy_lost
FROM raw_deliveries JOIN (SELECT seq, is_first, fault FROM converted_raw_deliveries) USING (seq)
GROUP BY order_id
HAVING count(*) > 1
