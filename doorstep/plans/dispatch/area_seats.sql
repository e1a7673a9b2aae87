-- The area batches under a single key.
-- uses: area_dispatch_batches
SELECT {'radius': radius, 'zrow': zrow, 'zcol': zcol} AS batch_id, side, pos, order_id
FROM area_dispatch_batches
