-- Every order once per zone that it lies within three of; zrow and zcol are that centre's.
-- uses: zoned_orders
SELECT centre.zrow, centre.zcol, member.* EXCLUDE (zrow, zcol),
       greatest(abs(member.zrow - centre.zrow), abs(member.zcol - centre.zcol)) AS ring
FROM (SELECT DISTINCT zrow, zcol FROM zoned_orders) AS centre
JOIN (SELECT order_id, city, delivery_user_id, zone, zrow, zcol, receipt_dt, hour,
             delivery_minutes, ds FROM zoned_orders) AS member
    ON member.zrow BETWEEN centre.zrow - 3 AND centre.zrow + 3
   AND member.zcol BETWEEN centre.zcol - 3 AND centre.zcol + 3
