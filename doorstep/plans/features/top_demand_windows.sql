-- uses: zoned_orders
SELECT (row_number() OVER busiest_first)::INTEGER AS demand_rank,
       zone, time_window, count(*) AS n_orders
FROM zoned_orders
GROUP BY zone, zrow, zcol, time_window
WINDOW busiest_first AS (ORDER BY count(*) DESC, time_window, zrow, zcol)
QUALIFY demand_rank <= 20
