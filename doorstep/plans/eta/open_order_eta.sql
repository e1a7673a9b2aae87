-- uses: scored(open_order_inputs)
SELECT order_id, round_id, zone, p10, p50, p90
FROM scored_open_order_inputs
