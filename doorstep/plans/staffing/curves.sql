-- Per area, hour and staffing level: the mean over dates of the mean time in the system.
-- uses: replayed($source)
WITH shifts AS (
    SELECT zrow, zcol, hour, n_couriers, count(*) AS orders,
           count(DISTINCT delivery_user_id) AS couriers,
           avg(wait_minutes + delivery_minutes) AS minutes
    FROM replayed_$source
    GROUP BY zrow, zcol, hour, n_couriers, day
), levels AS (
    SELECT zrow, zcol, hour, n_couriers, sum(orders)::BIGINT AS n_orders, count(*) AS n_dates,
           avg(couriers) AS observed_couriers, avg(minutes) AS avg_minutes,
           min(avg(minutes)) OVER (PARTITION BY zrow, zcol, hour) AS best_minutes
    FROM shifts
    GROUP BY zrow, zcol, hour, n_couriers
)
SELECT *, max(avg_minutes) FILTER (n_couriers = 3) OVER curve AS understaffed_minutes,
       n_couriers = min(n_couriers) FILTER (avg_minutes <= 1.10 * best_minutes) OVER curve
           AS is_efficient
FROM levels
WINDOW curve AS (PARTITION BY zrow, zcol, hour)
