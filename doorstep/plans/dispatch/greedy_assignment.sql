-- uses: greedy(pair_costs)
SELECT batch_id, i, turn_no::INTEGER AS turn_no, j::INTEGER AS j, cost
FROM greedy_pair_costs
