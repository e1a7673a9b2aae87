-- uses: priced(zone_seats)
SELECT batch_id.zone, batch_id.batch_no, * EXCLUDE (batch_id)
FROM priced_zone_seats
