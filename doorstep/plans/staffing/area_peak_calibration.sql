-- uses: peak_members
SELECT zrow, zcol, count(*) AS area_orders, count(DISTINCT ds) AS n_days,
       area_orders / greatest(n_days, 1) AS orders_per_hour, avg(delivery_minutes) AS mean_minutes,
       quantile_cont(delivery_minutes, 0.1) AS p10_minutes,
       quantile_cont(delivery_minutes, 0.5) AS p50_minutes,
       quantile_cont(delivery_minutes, 0.9) AS p90_minutes
FROM peak_members
GROUP BY zrow, zcol
