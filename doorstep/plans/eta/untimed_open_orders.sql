-- The distinct open orders in the shape of raw order rows that have not been signed for.
SELECT DISTINCT *, 0 AS seq, NULL::VARCHAR AS sign_time
FROM open_orders
