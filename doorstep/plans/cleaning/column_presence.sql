-- Every raw column with its place and the number of its values that are present.
WITH counts AS (
    SELECT count(*) AS table_rows,
           MAP {'seq': count(seq), 'order_id': count(order_id),
                'from_city_name': count(from_city_name),
                'delivery_user_id': count(delivery_user_id),
                'poi_lng': count(*) FILTER (NOT isnan(poi_lng)),
                'poi_lat': count(*) FILTER (NOT isnan(poi_lat)),
                'receipt_lng': count(*) FILTER (NOT isnan(receipt_lng)),
                'receipt_lat': count(*) FILTER (NOT isnan(receipt_lat)),
                'sign_lng': count(*) FILTER (NOT isnan(sign_lng)),
                'sign_lat': count(*) FILTER (NOT isnan(sign_lat)),
                'aoi_id': count(aoi_id), 'from_dipan_id': count(from_dipan_id),
                'typecode': count(typecode), 'receipt_time': count(receipt_time),
                'sign_time': count(sign_time), 'ds': count(ds)} AS present
    FROM raw_deliveries
)
SELECT unnest(map_keys(present)) AS column_name, unnest(range(16)) AS place,
       unnest(map_values(present)) AS present_rows, table_rows
FROM counts
