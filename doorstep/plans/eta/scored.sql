-- Rows that have a list of features, with the saved models' p10, p50 and p90.
WITH RECURSIVE inputs AS MATERIALIZED (
    SELECT row_number() OVER () AS input_no, * FROM $source
), walk AS (
    SELECT input_no, tree_id, if(len(split_feature) = 0, -1, 0) AS node
    FROM inputs, eta_trees
    UNION ALL
    SELECT input_no, tree_id,
           if(coalesce(features[split_feature[node + 1] + 1] <= threshold[node + 1],
                       missing_left[node + 1]),
              left_child[node + 1], right_child[node + 1])
    FROM walk JOIN inputs USING (input_no) JOIN eta_trees USING (tree_id)
    WHERE node >= 0
), sums AS (
    SELECT input_no,
           sum(leaf_value[-node] ORDER BY tree_id) FILTER (model_name = 'p10') AS p10,
           sum(leaf_value[-node] ORDER BY tree_id) FILTER (model_name = 'p50') AS p50,
           sum(leaf_value[-node] ORDER BY tree_id) FILTER (model_name = 'p90') AS p90
    FROM walk JOIN eta_trees USING (tree_id)
    WHERE node < 0
    GROUP BY input_no
)
SELECT inputs.* EXCLUDE (input_no, features),
       coalesce(p10, 0) AS p10, coalesce(p50, 0) AS p50, coalesce(p90, 0) AS p90
FROM inputs LEFT JOIN sums USING (input_no)
