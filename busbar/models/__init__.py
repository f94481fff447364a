"""Train/test splitting and model training, persistence, inference and explainability."""
