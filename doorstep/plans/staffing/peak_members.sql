-- The peak-hour orders of the area around every zone that has such an order itself.
-- uses: area_members
SELECT *
FROM area_members
WHERE hour = 18
QUALIFY min(ring) OVER (PARTITION BY zrow, zcol) = 0
