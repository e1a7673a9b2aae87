-- uses: corrected_places, order_features
WITH rebuilt AS (
    SELECT order_id, zone, time_window,
           nullif(count(zone) OVER (PARTITION BY zone, time_window), 0) AS demand_density
    FROM corrected_places
)
SELECT rebuilt.order_id,
       CASE WHEN former.order_id IS NULL THEN 'new'
            WHEN rebuilt.zone IS DISTINCT FROM former.zone
              OR rebuilt.time_window <> former.time_window THEN 'moved'
            WHEN rebuilt.demand_density <> former.demand_density THEN 'density' END AS change_kind,
       rebuilt.zone, rebuilt.time_window, rebuilt.demand_density,
       former.demand_density AS old_density
FROM rebuilt LEFT JOIN order_features AS former ON former.order_id = rebuilt.order_id
WHERE change_kind IS NOT NULL
