"""Anomaly detection job: score every gold row for unusual demand with an unsupervised model."""

import time
from dataclasses import asdict, replace

from pyspark.sql import DataFrame

from busbar.models.isolation import IsolationForest
from busbar.models.store import ModelStore, TrainedModel, collect_nodes
from busbar.runtime import store
from busbar.storage.warehouse import Warehouse

MODEL_NAME = "anomaly_detector"
# Demand deviation and volatility, plus the weather features that could explain them.
ANOMALY_FEATURES = (
    "demand_vs_roll_mean",
    "demand_roll_std_24h",
    "temperature_2m",
    "heating_degrees",
    "cooling_degrees",
)


def run(
    warehouse: Warehouse, gold: DataFrame, forest: IsolationForest = IsolationForest()
) -> DataFrame:
    """Fit and save an isolation forest, then overwrite `serving/anomaly_scores` with its scores."""
    features_df = store(
        gold.select("timestamp", "region", *ANOMALY_FEATURES), "anomaly-inputs"
    )
    row_count = features_df.count()
    forest = replace(forest, draw_rows=max(1, min(forest.draw_rows, row_count)))

    start_time = time.monotonic()
    nodes = collect_nodes(forest.grow(features_df, ANOMALY_FEATURES, row_count))
    training_seconds = time.monotonic() - start_time
    model_store = ModelStore(warehouse, MODEL_NAME)
    signature = dict(features_df.select(*ANOMALY_FEATURES).dtypes)
    trained_model = TrainedModel(
        model_store.new_uri(),
        "isolation_forest",
        signature,
        nodes,
        asdict(forest),
        training_seconds,
    )
    model = model_store.publish(trained_model, features_df, row_count, metrics={})

    scores_df = features_df.select(
        "timestamp",
        "region",
        "demand_vs_roll_mean",
        forest.score(model).alias("anomaly_score"),
    )
    return warehouse.save("serving/anomaly_scores", scores_df)
