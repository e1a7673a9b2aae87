-- uses: clean_orders
SELECT ds, count(*) AS n_orders, min(receipt_dt) AS first_receipt_dt,
       max(receipt_dt) AS last_receipt_dt,
       count(*) FILTER (ds IS DISTINCT FROM strftime(receipt_dt, '%m%d')::INTEGER)
           AS misfiled_orders
FROM clean_orders
GROUP BY ds
