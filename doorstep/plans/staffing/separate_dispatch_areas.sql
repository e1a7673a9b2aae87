-- uses: peak_members
WITH RECURSIVE candidates AS (
    SELECT zrow, zcol, count(*) FILTER (ring = 0) AS centre_orders, count(*) AS area_orders
    FROM peak_members
    GROUP BY zrow, zcol
), picks AS (
    SELECT list(candidates ORDER BY area_orders DESC, centre_orders DESC, zrow, zcol) AS ranking
    FROM candidates
    UNION ALL
    SELECT list_filter(ranking, lambda other: abs(other.zrow - best.zrow) > 6
                                           OR abs(other.zcol - best.zcol) > 6)
    FROM (SELECT ranking, ranking[1] AS best FROM picks WHERE len(ranking) > 0)
)
SELECT unnest(ranking[1])
FROM picks
WHERE len(ranking) > 0
