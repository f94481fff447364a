"""Queries for train/test splitting and model training on gold data.

Single fits default to the full 300 trees. The two hyperparameter search queries run 42 fits each, so they divide
the tree counts by `shorten` and report the number of trees fitted. All queries use the full training set.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busbar.models import metrics
from busbar.models.boosting import DEPTH_LIMITED, LEAF_LIMITED, Boosting
from busbar.models.split import TrainTestSplit
from busbar.models.store import ModelStore
from busbar.plans import (
    anomalies,
    carbon,
    evaluation,
    forecasts,
    scoring,
    silver,
    training,
)
from busbar.plans.training import LearningTask
from busbar.queries.common import (
    build_warehouse,
    load_gold_demand,
    gold_rows,
    load_model_dataset,
    read,
    load_split_dataset,
)
from busbar.runtime import materialize, small_frame
from busbar.schemas import PREDICTION, READING_KEY, TARGET
from busbar.storage.warehouse import GOLD_FEATURES, Warehouse

DEFAULT_NUM_TREES = DEPTH_LIMITED.trees
SHORT_SEARCH_FACTOR = 20


def chronological_split(
    spark: SparkSession, data_dir: str, train_share: float = 0.8
) -> DataFrame:
    """Return each gold row's chronological position, train/test assignment and fold."""
    return TrainTestSplit(train_share).positions(load_gold_demand(spark, data_dir))


def shuffled_split(
    spark: SparkSession, data_dir: str, train_share: float = 0.8, seed: int = 42
) -> DataFrame:
    """Split like `chronological_split`, but use a seeded shuffle instead of time order."""
    return TrainTestSplit(train_share, shuffle_seed=seed).positions(
        load_gold_demand(spark, data_dir)
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand model's input: the ordered features, target and split of every gold row."""
    return LearningTask(load_split_dataset(spark, data_dir)).matrix()


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test error metrics for a baseline that always predicts the mean training demand."""
    demand_df = materialize(
        load_gold_demand(spark, data_dir).select(*READING_KEY, TARGET)
    )
    return metrics.mean_baseline(TrainTestSplit().label(demand_df))


def _create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(Warehouse.scratch(spark), scoring.MODEL_NAME)


def _fit_and_predict_test_set(
    spark: SparkSession, data_dir: str, settings: Boosting
) -> DataFrame:
    task = LearningTask(load_split_dataset(spark, data_dir))
    [model] = training.train(_create_model_store(spark), task, [settings])
    trees_used = F.lit(len(model.roots)).alias("trees_used")
    return task.test_rows().select(
        "timestamp", "region", TARGET, model.prediction().alias(PREDICTION), trees_used
    )


def fit_depth_limited_trees(
    spark: SparkSession, data_dir: str, trees: int = DEFAULT_NUM_TREES
) -> DataFrame:
    """Fit and save depth-limited boosted trees, then score the test set with the reloaded model."""
    return _fit_and_predict_test_set(
        spark, data_dir, replace(DEPTH_LIMITED, trees=trees)
    )


def fit_leaf_limited_trees(
    spark: SparkSession, data_dir: str, trees: int = DEFAULT_NUM_TREES
) -> DataFrame:
    """Fit and save leaf-limited boosted trees, then score the test set with the reloaded model."""
    return _fit_and_predict_test_set(
        spark, data_dir, replace(LEAF_LIMITED, trees=trees)
    )


def grid_search(
    spark: SparkSession, data_dir: str, shorten: int = SHORT_SEARCH_FACTOR
) -> DataFrame:
    """Return the three-fold cross-validation error for all 16 hyperparameter sets across both model families."""
    tuning = training.tune(
        _create_model_store(spark),
        LearningTask(load_split_dataset(spark, data_dir)),
        shorten=shorten,
    )
    return small_frame(spark, tuning.trial_records(), training.SEARCH_REPORT)


def train_demand_model(
    spark: SparkSession, data_dir: str, shorten: int = SHORT_SEARCH_FACTOR
) -> DataFrame:
    """Run the training job and compare both tuned model families with the baseline."""
    return training.run(
        Warehouse.scratch(spark), load_model_dataset(spark, data_dir), shorten=shorten
    )


def retrain_and_score_requests(
    spark: SparkSession, data_dir: str, trees: int = DEFAULT_NUM_TREES
) -> DataFrame:
    """Train and register a model, then score the logged requests with the latest model in that store."""
    store = _create_model_store(spark)
    training.train(
        store,
        LearningTask(load_split_dataset(spark, data_dir)),
        [replace(DEPTH_LIMITED, trees=trees)],
    )
    predictions_df = scoring.run(
        store.warehouse, read(spark, data_dir, "score_requests"), store.models()
    )
    enriched_df = predictions_df.join(store.runs(), ["model_name", "model_uri"])
    return enriched_df.select(
        "request_id", "model_name", "model_uri", "n_features", "train_rows", PREDICTION
    )


def score_by_signature(
    spark: SparkSession, data_dir: str, trees: int = DEFAULT_NUM_TREES
) -> DataFrame:
    """Train on features without target leakage, then score all gold rows using only the saved model signature."""
    warehouse = build_warehouse(spark, data_dir)
    store = ModelStore(warehouse, scoring.MODEL_NAME)
    gold_df = TrainTestSplit().label(warehouse.rewritable(GOLD_FEATURES).read())
    training.train(
        store,
        LearningTask(gold_df, training.UNLEAKED_FEATURES),
        [replace(DEPTH_LIMITED, trees=trees)],
    )

    scored_df = evaluation.score_gold(warehouse, gold_df, store.models())
    n_features = (
        warehouse.saved(evaluation.GOLD_MODEL_INFO)
        .select(F.size("required_features"))
        .scalar()
    )
    return scored_df.select(
        "timestamp",
        "region",
        "split",
        "model_uri",
        n_features.alias("n_features"),
        TARGET,
        PREDICTION,
    )


def day_ahead_demand_forecast(
    spark: SparkSession, data_dir: str, trees: int = DEFAULT_NUM_TREES
) -> DataFrame:
    """Forecast demand 24 hours ahead over the test period, averaging the predictions of both model families."""
    settings = [replace(family, trees=trees) for family in forecasts.DAY_AHEAD_MODELS]
    return forecasts.forecast_demand(
        Warehouse.scratch(spark), gold_rows(spark, data_dir, generation=False), settings
    )


def next_day_demand_forecast(
    spark: SparkSession, data_dir: str, trees: int = DEFAULT_NUM_TREES
) -> DataFrame:
    """Train the day-ahead ensemble on all gold rows, then forecast the 24 hours after each region's last reading."""
    warehouse = build_warehouse(spark, data_dir)
    gold_df = warehouse.rewritable(GOLD_FEATURES).read()
    forecasts.refit_day_ahead(
        warehouse,
        gold_df,
        [replace(family, trees=trees) for family in forecasts.DAY_AHEAD_MODELS],
    )
    return forecasts.forecast_next_day(warehouse, gold_df)


def renewable_forecast(
    spark: SparkSession, data_dir: str, trees: int = DEFAULT_NUM_TREES
) -> DataFrame:
    """Predict solar and wind output over the test period from weather, calendar and lagged output features."""
    settings = replace(forecasts.RENEWABLE_MODEL, trees=trees)
    return forecasts.forecast_renewables(
        Warehouse.scratch(spark), gold_rows(spark, data_dir), settings
    )


def isolation_forest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an isolation forest anomaly score for every gold row."""
    return anomalies.run(
        Warehouse.scratch(spark), gold_rows(spark, data_dir, generation=False)
    )


def hourly_carbon_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's actual hourly carbon intensity (gCO2/kWh) from generation and emission factors."""
    generation_df = silver.clean_generation_by_week(
        read(spark, data_dir, "bronze_generation")
    )
    return carbon.compute_hourly_intensity(
        generation_df, read(spark, data_dir, "emission_factors")
    )


def carbon_intensity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's day-ahead forecast of hourly carbon intensity alongside the actual values."""
    actual_intensity_df = hourly_carbon_intensity(spark, data_dir)
    demand_df = silver.clean_demand_by_week(read(spark, data_dir, "bronze_demand"))
    weather_df, _ = silver.clean_weather(read(spark, data_dir, "bronze_weather"))
    return carbon.forecast_intensity(
        Warehouse.scratch(spark), actual_intensity_df, demand_df, weather_df
    )


def green_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive hours with low predicted carbon intensity in each region."""
    return carbon.find_green_windows(carbon_intensity_forecast(spark, data_dir))
