-- The greedy plan of cost matrices: one row per batch and order.
WITH RECURSIVE turns AS MATERIALIZED (
    SELECT batch_id, i,
           list({'cost': cost, 'j': j::BIGINT} ORDER BY cost, j) FILTER (isfinite(cost)) AS offers,
           if(offers IS NULL, NULL, row_number() OVER (
               PARTITION BY batch_id ORDER BY min(cost) FILTER (isfinite(cost)) NULLS LAST, i))
               AS turn_no
    FROM $source
    GROUP BY batch_id, i
), choices AS (
    SELECT batch_id, turn_no, offers[1] AS choice, []::BIGINT[] AS taken_before
    FROM turns WHERE turn_no = 1
    UNION ALL
    SELECT turns.batch_id, turns.turn_no,
           list_filter(offers, lambda offer:
               NOT list_contains(taken_before || [choice.j], offer.j))[1],
           taken_before || [choice.j]
    FROM choices JOIN turns
        ON turns.batch_id = choices.batch_id AND turns.turn_no = choices.turn_no + 1
)
SELECT batch_id, i, turn_no, choice.j, choice.cost
FROM turns LEFT JOIN choices USING (batch_id, turn_no)
