-- uses: totals(zone_seats)
WITH zones AS (
    SELECT batch_id.zone, count(*) AS batches,
           count(*) FILTER (greedy - optimal > 1e-6) AS improved_batches,
           avg(greedy) AS greedy_minutes, avg(optimal) AS optimal_minutes,
           (greedy_minutes - optimal_minutes) / nullif(greedy_minutes, 0) AS improvement
    FROM totals_zone_seats
    GROUP BY batch_id.zone
)
SELECT * REPLACE (if(abs(improvement) < 1e-9, 0, improvement) AS improvement)
FROM zones
