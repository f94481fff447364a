-- The name of the newest saved model.
SELECT model_uri FROM saved_models ORDER BY created_at DESC, model_uri DESC LIMIT 1
