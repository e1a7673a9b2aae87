-- uses: clean_orders
SELECT count(*) AS n_orders, avg(delivery_minutes) AS mean_minutes,
       stddev_samp(delivery_minutes) AS std_minutes, min(delivery_minutes) AS min_minutes,
       quantile_cont(delivery_minutes, 0.1) AS p10_minutes,
       quantile_cont(delivery_minutes, 0.5) AS p50_minutes,
       quantile_cont(delivery_minutes, 0.9) AS p90_minutes,
       max(delivery_minutes) AS max_minutes
FROM clean_orders
