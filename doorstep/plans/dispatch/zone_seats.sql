-- The zone batches under a single key.
-- uses: dispatch_batches
SELECT {'zone': zone, 'batch_no': batch_no} AS batch_id, side, pos, order_id
FROM dispatch_batches
