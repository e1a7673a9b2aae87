-- uses: zoned_orders
WITH drawn AS (
    SELECT zone, order_id, delivery_user_id,
           row_number() OVER (PARTITION BY zone ORDER BY md5(order_id || ':42'), order_id) - 1
               AS place
    FROM zoned_orders
)
SELECT zone, place // 12 AS batch_no, if(place % 12 < 6, 'order', 'courier') AS side,
       (place % 6)::INTEGER AS pos, order_id, delivery_user_id
FROM drawn
QUALIFY count(*) OVER (PARTITION BY zone, place // 12) = 12
