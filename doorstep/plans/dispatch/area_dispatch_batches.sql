-- uses: area_members
WITH drawn AS (
    SELECT radius, zrow, zcol, order_id, count(*) OVER area AS area_orders,
           row_number() OVER (area ORDER BY md5(order_id || ':42'), order_id) - 1 AS place
    FROM area_members JOIN (VALUES (0), (1), (2)) AS radii(radius) ON ring <= radius
    WINDOW area AS (PARTITION BY radius, zrow, zcol)
)
SELECT radius, zrow, zcol, if(place < 6, 'order', 'courier') AS side,
       (place % 6)::INTEGER AS pos, order_id
FROM drawn
WHERE place < 12 AND area_orders >= 12
