-- uses: replayed(hotspot_members)
SELECT n_couriers, order_id, start_dt, finish_dt, wait_minutes
FROM replayed_hotspot_members
WHERE hour = 18
