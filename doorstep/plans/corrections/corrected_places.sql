-- The orders after all corrections, with their zone and quarter hour.
-- uses: upsert_corrected_orders
SELECT *, floor(poi_lat / 700)::BIGINT || '_' || floor(poi_lng / 700)::BIGINT AS zone,
       time_bucket(INTERVAL 15 MINUTE, receipt_dt) AS time_window
FROM upsert_corrected_orders
