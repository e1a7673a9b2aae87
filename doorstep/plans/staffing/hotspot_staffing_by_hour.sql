-- uses: curves(hotspot_members)
SELECT hour, n_orders, n_dates, understaffed_minutes, n_couriers AS efficient_couriers,
       avg_minutes AS efficient_minutes
FROM curves_hotspot_members
WHERE is_efficient
