-- uses: zoned_orders
SELECT zone, zrow, zcol, count(*) AS n_orders, count(DISTINCT zone_fine) AS fine_zones,
       count(DISTINCT delivery_user_id) AS couriers, avg(delivery_minutes) AS avg_minutes,
       quantile_cont(delivery_minutes, 0.5) AS p50_minutes,
       quantile_cont(delivery_minutes, 0.9) AS p90_minutes, count(*) >= 12 AS is_eligible
FROM zoned_orders
GROUP BY zone, zrow, zcol
