-- The nodes of all saved models, each split with the place of its feature.
-- uses: model_features
SELECT *
FROM (SELECT model_uri, base_value, unnest(nodes, recursive := true) FROM saved_models)
LEFT JOIN model_features USING (feature)
