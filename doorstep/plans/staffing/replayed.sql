-- Every order of an area at every staffing level, with the moment at which it gets a courier.
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, receipt_dt::DATE AS day, to_seconds(round(delivery_minutes * 60)) AS service,
           row_number() OVER (PARTITION BY zrow, zcol, receipt_dt::DATE, hour
                              ORDER BY receipt_dt, order_id) AS turn
    FROM $source
), couriers AS (
    SELECT zrow, zcol, day, hour, turn, n_couriers, repeat([receipt_dt], n_couriers) AS free_at
    FROM queue, (SELECT unnest([3, 5, 8, 10, 12, 15, 20, 25, 30]) AS n_couriers)
    WHERE turn = 1
    UNION ALL
    SELECT zrow, zcol, day, hour, turn + 1, n_couriers,
           list_sort(free_at[2:] || [greatest(free_at[1], receipt_dt) + service])
    FROM couriers JOIN queue USING (zrow, zcol, day, hour, turn)
)
SELECT zrow, zcol, day, hour, n_couriers, order_id, delivery_user_id, delivery_minutes,
       greatest(free_at[1], receipt_dt) AS start_dt, start_dt + service AS finish_dt,
       date_diff('second', receipt_dt, start_dt) / 60 AS wait_minutes
FROM couriers JOIN queue USING (zrow, zcol, day, hour, turn)
