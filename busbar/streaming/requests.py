"""Streaming inference that records one response per scoring request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busbar.models.store import SavedModels
from busbar.plans.scoring import answer
from busbar.runtime import run_concurrently
from busbar.schemas import PREDICTION
from busbar.sources.requests import STATUS_ACCEPTED
from busbar.storage.warehouse import PREDICTIONS, REJECTIONS, Warehouse
from busbar.streaming.runner import drain


def answer_requests(
    warehouse: Warehouse,
    requests_df: DataFrame,
    models: SavedModels,
    model_uri: str | None = None,
) -> DataFrame:
    """Stream the available requests into the prediction and rejection tables, and return all responses so far.

    The model is loaded before the stream starts. A duplicate request keeps its original response.
    """
    model = models.load(model_uri)
    predictions = warehouse.append_only(PREDICTIONS)
    rejections = warehouse.append_only(REJECTIONS)

    def score_batch(batch_df: DataFrame) -> None:
        scored_df, rejected_df = answer(batch_df, model)
        run_concurrently(
            warehouse.spark,
            lambda: predictions.insert_unseen(scored_df),
            lambda: rejections.insert_unseen(rejected_df),
        )

    drain(warehouse, "score_requests", requests_df, score_batch)
    accepted_df = predictions.read().withColumn("status", F.lit(STATUS_ACCEPTED))
    responses_df = accepted_df.unionByName(rejections.read(), allowMissingColumns=True)
    return responses_df.select(
        "request_id", "received_at", "status", "model_uri", PREDICTION
    )
