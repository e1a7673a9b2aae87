-- uses: order_features
SELECT count(*) AS n_orders, count(DISTINCT zone) AS zones,
       count(DISTINCT zone_fine) AS fine_zones, n_orders / nullif(zones, 0) AS orders_per_zone,
       avg(demand_density) AS density_mean, quantile_cont(demand_density, 0.5) AS density_median,
       max(demand_density) AS density_max, quantile_cont(dist_m, 0.5) AS dist_median,
       quantile_cont(dist_m, 0.9) AS dist_p90, avg(is_rush) AS rush_share
FROM order_features
