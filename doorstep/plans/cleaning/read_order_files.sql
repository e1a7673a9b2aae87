-- uses: judged_lines
SELECT seq, file_name,
       try_cast(fields[1] AS BIGINT) AS order_id, fields[2] AS from_city_name,
       try_cast(fields[3] AS BIGINT) AS delivery_user_id,
       try_cast(fields[4] AS DOUBLE) AS poi_lng, try_cast(fields[5] AS DOUBLE) AS poi_lat,
       try_cast(fields[6] AS DOUBLE) AS receipt_lng, try_cast(fields[7] AS DOUBLE) AS receipt_lat,
       try_cast(fields[8] AS DOUBLE) AS sign_lng, try_cast(fields[9] AS DOUBLE) AS sign_lat,
       fields[10] AS aoi_id, fields[11] AS from_dipan_id, fields[12] AS typecode,
       fields[13] AS receipt_time, fields[14] AS sign_time, try_cast(fields[15] AS INTEGER) AS ds
FROM judged_lines
WHERE outcome = 'accepted'
