"""Data loading and warehouse setup helpers shared by the queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from busbar.models.split import TrainTestSplit
from busbar.models.store import SavedModels
from busbar.plans import bronze, gold, silver
from busbar.runtime import store
from busbar.schemas import MODEL_FEATURES, TARGET
from busbar.sources.feeds import ALL_FEEDS, Feed
from busbar.sources.inputs import InputTables
from busbar.storage.warehouse import Warehouse


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table for parsing or cleaning."""
    return InputTables(spark, data_dir).read(table_name)


def read_bronze_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four bronze tables, keyed by table name."""
    return {
        feed.table.full_name: read(spark, data_dir, feed.table.full_name)
        for feed in ALL_FEEDS
    }


def saved_models(spark: SparkSession, data_dir: str) -> SavedModels:
    """Load the saved demand models from the input directory."""
    return SavedModels(read(spark, data_dir, "saved_models"))


def create_scratch_warehouse(inputs: InputTables, feeds: Sequence[Feed]) -> Warehouse:
    """Create a scratch warehouse seeded with copies of the feeds' bronze tables."""
    warehouse = Warehouse.scratch(inputs.spark)
    bronze.import_history(warehouse, inputs, feeds)
    return warehouse


def build_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse and run the silver and gold jobs in it."""
    warehouse = Warehouse.scratch(spark)
    silver.run(
        warehouse, silver.BronzeRows.from_tables(InputTables(spark, data_dir).read)
    )
    gold.run(warehouse)
    return warehouse


def load_features(
    spark: SparkSession, data_dir: str, generation: bool = True, weather: bool = True
) -> DataFrame:
    """Build features for every cleaned demand reading. Columns from a disabled source are null."""
    inputs = InputTables(spark, data_dir)
    return gold.build_features_from_bronze(
        inputs.read("bronze_demand"),
        inputs.read("bronze_generation") if generation else None,
        inputs.read("bronze_weather") if weather else None,
    )


def gold_rows(
    spark: SparkSession, data_dir: str, generation: bool = True, weather: bool = True
) -> DataFrame:
    """Return the gold rows as a lazy DataFrame, so that Spark can prune unused columns."""
    return gold.drop_warm_up(load_features(spark, data_dir, generation, weather))


def load_gold_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `gold_rows` with the generation and weather sources disabled."""
    return gold_rows(spark, data_dir, generation=False, weather=False)


def load_model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand model's features and target for every gold row, materialized for reuse."""
    bronze_rows = silver.BronzeRows.from_tables(InputTables(spark, data_dir).read)
    return gold.materialize_from_bronze(
        bronze_rows, ("timestamp", "region", TARGET, *MODEL_FEATURES), "model-rows"
    )


def load_split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the model dataset and add chronological `split` and `fold` columns."""
    return TrainTestSplit().label(load_model_dataset(spark, data_dir))
