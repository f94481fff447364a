"""Queries that build and summarise the silver tables."""

from pyspark.sql import DataFrame, SparkSession

from busbar.operators.trailing import TrailingWindow
from busbar.plans import reports, silver
from busbar.queries.common import read
from busbar.sources.inputs import InputTables
from busbar.storage.warehouse import Warehouse


def silver_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job and report row and null counts before and after cleaning."""
    bronze = silver.BronzeRows.from_tables(InputTables(spark, data_dir).read)
    warehouse = Warehouse.scratch(spark)
    silver.run(warehouse, bronze)
    return silver.report_quality(warehouse, bronze)


def silver_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver demand table, with one positive reading per region and timestamp."""
    return silver.write_demand(
        Warehouse.scratch(spark), read(spark, data_dir, "bronze_demand")
    )


def silver_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver generation table, with normalised fuel codes and the renewable flag."""
    return silver.write_generation(
        Warehouse.scratch(spark), read(spark, data_dir, "bronze_generation")
    )


def silver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver weather table, with nulls imputed and out-of-range readings dropped."""
    return silver.write_weather(
        Warehouse.scratch(spark), read(spark, data_dir, "bronze_weather")
    )


def weather_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact medians that the silver job uses to impute missing weather values."""
    weather_df = silver.deduplicate_weather(read(spark, data_dir, "bronze_weather"))
    return silver.fill_values_to_df(
        spark, silver.compute_weather_fill_values(weather_df)
    )


def approx_weather_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weather fill values using a single-pass quantile sketch, with exact value and null counts."""
    return silver.approximate_medians(
        silver.deduplicate_weather(read(spark, data_dir, "bronze_weather"))
    )


def demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coverage, mean and peak of cleaned demand per region."""
    return reports.demand_summary(
        silver.clean_demand(read(spark, data_dir, "bronze_demand"))
    )


def demand_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than one hour in each region's cleaned demand series."""
    bronze_df = read(spark, data_dir, "bronze_demand")
    window = TrailingWindow.over(
        silver.filter_valid_demand(bronze_df), lookback=1, drawn_from=bronze_df
    )
    return reports.demand_gaps(silver.clean_demand(bronze_df), window)


def fuel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and row count of cleaned generation per fuel type and renewable flag."""
    return reports.fuel_summary(
        silver.clean_generation(read(spark, data_dir, "bronze_generation"))
    )


def renewable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the renewable share of total generation per region."""
    return reports.renewable_share(
        silver.clean_generation(read(spark, data_dir, "bronze_generation"))
    )


def weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sunny readings and mean temperature, wind speed and radiation per region."""
    weather_df, _ = silver.clean_weather(read(spark, data_dir, "bronze_weather"))
    return reports.weather_summary(weather_df)
