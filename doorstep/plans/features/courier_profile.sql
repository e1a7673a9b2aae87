-- uses: clean_orders, scoring_frame
SELECT delivery_user_id, count(*) AS n_orders, count(DISTINCT ds) AS n_days,
       count(DISTINCT zone) AS zones, max(courier_load) AS max_load,
       avg(delivery_minutes) AS avg_minutes, quantile_cont(delivery_minutes, 0.9) AS p90_minutes,
       avg(zone_avg_min) AS usual_minutes, avg_minutes / usual_minutes AS pace_ratio
FROM scoring_frame JOIN clean_orders USING (order_id, delivery_user_id)
GROUP BY delivery_user_id
