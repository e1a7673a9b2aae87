-- The pairs of batches with their cost.
-- uses: scored(paired($source))
SELECT batch_id, i, j, order_id, courier_order_id, p50 AS eta_minutes, travel_minutes,
       p50 + travel_minutes AS cost
FROM scored_paired_$source
