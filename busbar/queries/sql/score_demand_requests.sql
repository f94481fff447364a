-- The newest model's prediction for every valid request.
-- uses: request_inputs, request_bodies, tree_nodes, newest_model
WITH RECURSIVE descent AS (
    SELECT
        request_id,
        unnest((SELECT list({model_uri: model_uri, tree: tree, node: node}) FROM tree_nodes WHERE node = 0),
            recursive := true)
    FROM request_inputs
    UNION ALL
    SELECT
        request_id, model_uri, tree,
        if(coalesce(features[place] <= threshold, missing_left), left_node, right_node)
    FROM descent JOIN tree_nodes USING (model_uri, tree, node) JOIN request_inputs USING (request_id)
    WHERE feature IS NOT NULL
)
SELECT
    request_id, received_at, 'demand_forecaster' AS model_name, model_uri,
    max(base_value) + sum(leaf_value) AS predicted_demand_mwh
FROM descent
JOIN newest_model USING (model_uri)
JOIN tree_nodes USING (model_uri, tree, node)
JOIN request_bodies USING (request_id)
GROUP BY ALL
