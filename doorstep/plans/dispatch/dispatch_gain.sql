-- uses: totals(zone_seats), zone_profile
SELECT (SELECT count(*) FROM zone_profile WHERE is_eligible) AS eligible_zones,
       count(*) AS batches, avg(greedy) AS greedy_minutes, avg(optimal) AS optimal_minutes,
       (greedy_minutes - optimal_minutes) / nullif(greedy_minutes, 0) AS improvement,
       greedy_minutes / 6 AS greedy_per_order, optimal_minutes / 6 AS optimal_per_order,
       greedy_per_order - optimal_per_order AS saved_per_order
FROM totals_zone_seats
