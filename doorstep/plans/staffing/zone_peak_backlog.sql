-- uses: zoned_orders
WITH events AS (
    SELECT zone, unnest([receipt_dt, sign_dt]) AS moment, unnest([1, -1]) AS change
    FROM zoned_orders
), backlog AS (
    SELECT *, sum(change) OVER (PARTITION BY zone ORDER BY moment) AS under_way FROM events
)
SELECT zone, count(*) // 2 AS n_orders, max(under_way)::BIGINT AS max_under_way,
       first(moment ORDER BY under_way DESC, moment) AS first_peak_dt
FROM backlog
GROUP BY zone
