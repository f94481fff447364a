-- Every saved model's prediction for every gold row.
-- uses: feature_matrix, tree_nodes
WITH RECURSIVE descent AS (
    SELECT
        timestamp, region,
        unnest((SELECT list({model_uri: model_uri, tree: tree, node: node}) FROM tree_nodes WHERE node = 0),
            recursive := true)
    FROM feature_matrix
    UNION ALL
    SELECT
        timestamp, region, model_uri, tree,
        if(coalesce(features[place] <= threshold, missing_left), left_node, right_node)
    FROM descent JOIN tree_nodes USING (model_uri, tree, node) JOIN feature_matrix USING (timestamp, region)
    WHERE feature IS NOT NULL
)
SELECT timestamp, region, split, model_uri, demand_mwh, max(base_value) + sum(leaf_value) AS predicted_demand_mwh
FROM descent JOIN tree_nodes USING (model_uri, tree, node) JOIN feature_matrix USING (timestamp, region)
GROUP BY ALL
