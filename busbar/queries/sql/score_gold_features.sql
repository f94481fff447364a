-- The newest model's prediction and residual for every gold row.
-- uses: gold_predictions, newest_model
SELECT *, demand_mwh - predicted_demand_mwh AS residual
FROM gold_predictions SEMI JOIN newest_model USING (model_uri)
