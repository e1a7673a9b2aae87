-- uses: zone_profile
WITH RECURSIVE eligible AS MATERIALIZED (
    SELECT * FROM zone_profile WHERE is_eligible
), touching AS MATERIALIZED (
    SELECT a.zone AS here, b.zone AS there
    FROM eligible AS a JOIN eligible AS b
        ON b.zrow BETWEEN a.zrow - 1 AND a.zrow + 1 AND b.zcol BETWEEN a.zcol - 1 AND a.zcol + 1
), reachable AS (
    SELECT zone AS start, zone AS here FROM eligible
    UNION
    SELECT start, there FROM reachable JOIN touching USING (here)
)
SELECT start AS zone, max(n_orders) FILTER (here = start) AS n_orders,
       first(here ORDER BY zrow, zcol) AS cluster_zone, count(*) AS cluster_zones,
       sum(n_orders)::BIGINT AS cluster_orders
FROM reachable JOIN eligible ON eligible.zone = here
GROUP BY start
