-- uses: area_members
SELECT radius, zrow, zcol, count(*) AS n_orders, count(*) FILTER (hour = 18) AS peak_orders,
       count(DISTINCT zone) AS zones
FROM area_members JOIN (VALUES (0), (1), (2), (3)) AS radii(radius) ON ring <= radius
GROUP BY radius, zrow, zcol
