-- Every waiting order with every free courier of its dispatch round.
-- uses: open_order_inputs, free_couriers, clean_orders
WITH history AS (
    SELECT delivery_user_id, avg(delivery_minutes) AS minutes FROM clean_orders GROUP BY ALL
)
SELECT round_id, order_id, delivery_user_id,
       sqrt((poi_lng - lng) ** 2 + (poi_lat - lat) ** 2) / 250 AS travel_minutes,
       features[:2] || [parcels] || features[4:9]
           || [coalesce(minutes, (SELECT avg(delivery_minutes) FROM clean_orders)), features[11]]
           AS features
FROM open_order_inputs
JOIN free_couriers USING (round_id)
LEFT JOIN history USING (delivery_user_id)
WHERE zone IS NOT NULL
