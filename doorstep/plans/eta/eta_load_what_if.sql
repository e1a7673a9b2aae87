-- uses: scored(assumed_load_inputs)
SELECT city, assumed_load, count(*) AS n_orders, avg(p50) AS assumed_minutes,
       max(avg(p50)) FILTER (assumed_load IS NULL) OVER (PARTITION BY city) AS current_minutes
FROM scored_assumed_load_inputs
GROUP BY city, assumed_load
QUALIFY assumed_load IS NOT NULL
