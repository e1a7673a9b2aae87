-- uses: order_features
SELECT city, is_weekend, hour, count(*) AS n_orders,
       count(*) / sum(count(*)) OVER (PARTITION BY city, is_weekend) AS order_share,
       quantile_cont(delivery_minutes, 0.1) AS p10_minutes,
       quantile_cont(delivery_minutes, 0.5) AS p50_minutes,
       quantile_cont(delivery_minutes, 0.9) AS p90_minutes,
       row_number() OVER (PARTITION BY city, is_weekend ORDER BY count(*) DESC, hour) = 1
           AS is_busiest
FROM order_features
GROUP BY city, is_weekend, hour
