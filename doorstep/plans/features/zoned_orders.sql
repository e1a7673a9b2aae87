-- The orders that have a zone, with its two numbers.
-- uses: order_features
SELECT *, split_part(zone, '_', 1)::BIGINT AS zrow, split_part(zone, '_', 2)::BIGINT AS zcol
FROM order_features
WHERE zone IS NOT NULL
