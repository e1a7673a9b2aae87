-- The greedy and the optimal total of six-by-six batches, the latter over all 720 assignments.
-- uses: greedy(priced($source))
WITH RECURSIVE assignments AS (
    SELECT batch_id, i, 1 << j AS taken, cost AS total FROM priced_$source WHERE i = 0
    UNION ALL
    SELECT pair.batch_id, pair.i, taken | (1 << j), total + cost
    FROM assignments JOIN priced_$source AS pair
        ON pair.batch_id = assignments.batch_id AND pair.i = assignments.i + 1
    WHERE taken & (1 << j) = 0
), optimal AS (
    SELECT batch_id, min(total) AS optimal FROM assignments WHERE i = 5 GROUP BY batch_id
)
SELECT batch_id, sum(cost) AS greedy, optimal
FROM greedy_priced_$source JOIN optimal USING (batch_id)
GROUP BY batch_id, optimal
