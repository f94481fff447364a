"""Scoring, evaluation and explainability queries for the saved demand models."""

from pyspark.sql import DataFrame, SparkSession

from busbar.models import metrics, shapley
from busbar.models.split import IS_TEST
from busbar.plans import evaluation, scoring
from busbar.queries.common import read, saved_models, load_split_dataset
from busbar.sources.requests import check_requests, to_model_inputs
from busbar.storage.warehouse import Warehouse


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring request's validation status and any missing or extra feature names."""
    return check_requests(read(spark, data_dir, "score_requests")).select(
        "request_id", "status", "missing", "extra"
    )


def coerce_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast valid scoring requests to the model's input signature."""
    return to_model_inputs(
        check_requests(read(spark, data_dir, "score_requests"))
    ).drop("received_at")


def score_demand_requests(
    spark: SparkSession, data_dir: str, model_uri: str | None = None
) -> DataFrame:
    """Run the scoring job on the logged requests using `model_uri`, defaulting to the latest model."""
    requests_df = read(spark, data_dir, "score_requests")
    return scoring.run(
        Warehouse.scratch(spark), requests_df, saved_models(spark, data_dir), model_uri
    )


def score_gold_features(
    spark: SparkSession, data_dir: str, model_uri: str | None = None
) -> DataFrame:
    """Compute each gold row's prediction and residual using `model_uri`, defaulting to the latest model."""
    models = saved_models(spark, data_dir)
    return evaluation.score_gold(
        Warehouse.scratch(spark), load_split_dataset(spark, data_dir), models, model_uri
    )


def _compute_test_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    model = saved_models(spark, data_dir).load()
    return evaluation.with_residuals(
        load_split_dataset(spark, data_dir).where(IS_TEST), model
    )


def prediction_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the latest model's predictions and of actual demand on the test set."""
    return evaluation.prediction_histograms(_compute_test_residuals(spark, data_dir))


def model_errors_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's test error metrics per region."""
    return metrics.regression_errors(
        _compute_test_residuals(spark, data_dir), ["region"]
    )


def saved_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved model's training and test error metrics with the mean baseline."""
    return evaluation.saved_model_performance(
        load_split_dataset(spark, data_dir), saved_models(spark, data_dir)
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest model of each family with the baseline and identify the best by test error."""
    return evaluation.compare_families(
        load_split_dataset(spark, data_dir), saved_models(spark, data_dir)
    )


def feature_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature Shapley values for each of the latest model's test predictions."""
    model = saved_models(spark, data_dir).load()
    return shapley.feature_contributions(
        load_split_dataset(spark, data_dir).where(IS_TEST), model
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest model's features by mean absolute Shapley value on the test set."""
    return shapley.feature_importance(feature_contributions(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training set and the scoring requests."""
    return evaluation.feature_drift(
        load_split_dataset(spark, data_dir), coerce_requests(spark, data_dir)
    )
