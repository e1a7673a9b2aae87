-- uses: missing_rates, cleaning_funnel, duration_summary, orders_per_city
SELECT 'missing' AS section, subject, metric, value
FROM (SELECT column_name AS subject, COLUMNS(* EXCLUDE column_name)::DOUBLE FROM missing_rates)
UNPIVOT INCLUDE NULLS (value FOR metric IN (missing_rows, missing_rate, is_empty))
UNION ALL
SELECT 'funnel', NULL, metric, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM cleaning_funnel)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'duration', NULL, metric, round_even(value::DECIMAL(18, 12), 1)::DOUBLE
FROM (SELECT COLUMNS(* EXCLUDE n_orders)::DOUBLE FROM duration_summary)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'duration', NULL, 'n_orders', n_orders FROM duration_summary
UNION ALL
SELECT 'cities', city, unnest(['n_orders', 'city_rank']), unnest([n_orders, city_rank])
FROM orders_per_city
