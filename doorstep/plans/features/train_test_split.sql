-- uses: clean_orders
SELECT order_id, (('0x' || md5(order_id::VARCHAR)[1:8])::BIGINT % 100)::INTEGER AS bucket,
       bucket < 20 AS is_test
FROM clean_orders
