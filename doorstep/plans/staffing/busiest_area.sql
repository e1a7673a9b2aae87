-- uses: peak_members
WITH candidates AS (
    SELECT zrow, zcol, count(*) FILTER (ring = 0) AS centre_orders, count(*) AS area_orders,
           count(DISTINCT ds) AS n_days, area_orders / greatest(n_days, 1) AS orders_per_hour,
           orders_per_hour / 60 AS arrivals_per_minute,
           quantile_cont(delivery_minutes, 0.5) AS median_minutes,
           avg(delivery_minutes) AS mean_minutes
    FROM peak_members
    GROUP BY zrow, zcol
    ORDER BY centre_orders DESC, zrow, zcol
    LIMIT 50
)
SELECT * FROM candidates ORDER BY area_orders DESC, centre_orders DESC, zrow, zcol LIMIT 1
