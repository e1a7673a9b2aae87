-- uses: area_members
WITH centres AS (
    SELECT city, hour, zrow, zcol, count(*) FILTER (ring = 0) AS centre_orders,
           count(*) AS area_orders
    FROM area_members
    WHERE city IS NOT NULL
    GROUP BY city, hour, zrow, zcol
    HAVING centre_orders > 0
), candidates AS (
    SELECT *, area_orders / sum(centre_orders) OVER (PARTITION BY city, hour) AS area_share
    FROM centres
    QUALIFY row_number() OVER (
        PARTITION BY city, hour ORDER BY centre_orders DESC, zrow, zcol) <= 50
)
SELECT *
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY city, hour ORDER BY area_orders DESC, centre_orders DESC, zrow, zcol) = 1
