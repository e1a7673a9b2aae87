-- uses: totals(area_seats)
SELECT radius, approx_km::DOUBLE AS approx_km, count(greedy) AS batches,
       avg(greedy) / 6 AS greedy_per_order, avg(optimal) / 6 AS optimal_per_order,
       (greedy_per_order - optimal_per_order) / nullif(greedy_per_order, 0) AS improvement
FROM (VALUES (0, 0.7), (1, 2.0), (2, 3.5)) AS radii(radius, approx_km)
LEFT JOIN totals_area_seats ON batch_id.radius = radius
GROUP BY radius, approx_km
