-- uses: scored(model_inputs)
SELECT *, p10 > p50 OR p50 > p90 AS is_crossed
FROM scored_model_inputs
