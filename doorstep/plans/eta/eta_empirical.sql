-- uses: order_features, train_test_split
WITH memberships AS (
    SELECT order_id, is_test, delivery_minutes, unnest([1, 2, 3, 4]) AS preference,
           unnest(['zone_hour', 'zone', 'city', 'all']) AS basis,
           unnest([zone || ' ' || hour, zone, city, 'all']) AS member
    FROM order_features JOIN train_test_split USING (order_id)
), bands AS (
    SELECT basis, member, count(*) AS basis_rows,
           quantile_cont(delivery_minutes, [0.1, 0.5, 0.9]) AS band
    FROM memberships
    WHERE NOT is_test
    GROUP BY basis, member
)
SELECT order_id, delivery_minutes, basis, coalesce(basis_rows, 0) AS basis_rows,
       band[1] AS p10, band[2] AS p50, band[3] AS p90
FROM memberships LEFT JOIN bands USING (basis, member)
WHERE is_test AND (bands.basis_rows >= 50 OR basis = 'all')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY preference) = 1
