-- uses: curves(peak_members)
SELECT zrow, zcol, n_orders AS area_orders, understaffed_minutes, best_minutes,
       n_couriers AS efficient_couriers, avg_minutes AS efficient_minutes, observed_couriers
FROM curves_peak_members
WHERE is_efficient
