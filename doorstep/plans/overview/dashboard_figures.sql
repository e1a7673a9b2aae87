-- uses: cleaning_funnel, feature_summary, duration_summary, eta_metrics, feature_importance
-- uses: dispatch_gain_by_radius, peak_staffing_curve
WITH staffing AS (
    SELECT max(avg_minutes) FILTER (n_couriers = 3) AS understaffed_minutes,
           max(n_couriers) FILTER (is_efficient) AS efficient_couriers,
           max(avg_minutes) FILTER (is_efficient) AS efficient_minutes,
           1 - efficient_minutes / understaffed_minutes AS staffing_cut
    FROM peak_staffing_curve
), figures AS (
    SELECT raw_rows, clean_rows, retention, zones, orders_per_zone, p10_minutes, p90_minutes,
           mae, p90_coverage, improvement AS mae_improvement,
           (SELECT sum(gain) FILTER (feature IN ('courier_avg_min', 'zone_avg_min'))
                   / nullif(sum(gain), 0)
            FROM feature_importance) AS history_gain_share,
           (SELECT improvement FROM dispatch_gain_by_radius WHERE radius = 2)
               AS widest_dispatch_improvement,
           staffing.*
    FROM cleaning_funnel, feature_summary, duration_summary, eta_metrics, staffing
)
SELECT metric, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM figures)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
