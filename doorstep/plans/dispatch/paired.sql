-- The order and courier pairs of batches, with the courier's features in place of the order's.
-- uses: scoring_inputs
WITH seats AS (SELECT * FROM $source JOIN scoring_inputs USING (order_id))
SELECT batch_id, o.pos AS i, c.pos AS j, o.order_id, c.order_id AS courier_order_id,
       sqrt((o.poi_lng - c.poi_lng) ** 2 + (o.poi_lat - c.poi_lat) ** 2) / 250 AS travel_minutes,
       list_transform(range(1, 12), lambda k: if(k IN (3, 10), c.features[k], o.features[k]))
           AS features
FROM seats AS o JOIN seats AS c USING (batch_id)
WHERE o.side = 'order' AND c.side = 'courier'
