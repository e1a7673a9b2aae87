-- uses: curves(hotspot_members)
WITH levels AS (
    SELECT n_couriers, zrow, zcol, avg_minutes,
           lag(avg_minutes) OVER (ORDER BY n_couriers) - avg_minutes AS saved_minutes, is_efficient
    FROM curves_hotspot_members
    WHERE hour = 18
)
SELECT * REPLACE (if(saved_minutes < 1e-9, 0, saved_minutes) AS saved_minutes)
FROM levels
