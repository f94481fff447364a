"""Queries that run each streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from busbar import streaming
from busbar.plans.bronze import series_report, with_numbers
from busbar.queries.common import saved_models, create_scratch_warehouse
from busbar.sources.feeds import ALL_FEEDS, DEMAND
from busbar.sources.inputs import InputTables
from busbar.storage.warehouse import Warehouse


def stream_ingest_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream demand payloads into bronze and return the inserted rows, one per new key."""
    inputs = InputTables(spark, data_dir)
    inserted_by_table = streaming.load_bronze(
        create_scratch_warehouse(inputs, [DEMAND]), inputs, [DEMAND]
    )
    return with_numbers(inserted_by_table[DEMAND.table.full_name])


def stream_bronze_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all four feeds into bronze and report the rows inserted per series."""
    inputs = InputTables(spark, data_dir)
    return series_report(
        streaming.load_bronze(create_scratch_warehouse(inputs, ALL_FEEDS), inputs),
        count="added_rows",
    )


def stream_silver_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the silver demand table from a bronze stream and return the table."""
    stream_df = InputTables(spark, data_dir).stream("bronze_demand")
    return streaming.maintain_silver_demand(Warehouse.scratch(spark), stream_df)


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update demand spike alerts from a bronze stream and return the active alerts."""
    stream_df = InputTables(spark, data_dir).stream("bronze_demand")
    return streaming.maintain_spike_alerts(Warehouse.scratch(spark), stream_df)


def stream_fuel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the fuel mix table from a bronze stream and return the table."""
    stream_df = InputTables(spark, data_dir).stream("bronze_generation")
    return streaming.maintain_fuel_mix(Warehouse.scratch(spark), stream_df)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request log as a stream, returning one prediction or rejection per request."""
    stream_df = InputTables(spark, data_dir).stream("score_requests")
    return streaming.answer_requests(
        Warehouse.scratch(spark), stream_df, saved_models(spark, data_dir)
    )
