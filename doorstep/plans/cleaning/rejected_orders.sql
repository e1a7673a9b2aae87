-- uses: converted(raw_deliveries)
SELECT seq, order_id, if(is_first, fault, 'duplicate') AS reason, receipt_time, sign_time,
       if(is_first, delivery_minutes, NULL) AS delivery_minutes
FROM converted_raw_deliveries
WHERE NOT is_first OR fault IS NOT NULL
