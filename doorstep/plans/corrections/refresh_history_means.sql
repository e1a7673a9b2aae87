-- uses: corrected_places
WITH memberships AS (
    SELECT unnest(['courier', 'zone', 'all']) AS kind,
           unnest([delivery_user_id::VARCHAR, zone, 'all']) AS member, delivery_minutes
    FROM corrected_places
)
SELECT kind, member, count(*) AS n_orders, avg(delivery_minutes) AS avg_minutes
FROM memberships
WHERE member IS NOT NULL
GROUP BY kind, member
