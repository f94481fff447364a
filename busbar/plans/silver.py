"""Silver job: cast, validate and deduplicate bronze readings.

Deduplication keeps the earliest ingested row for each key and breaks ties by the lowest values, so the
result is deterministic regardless of row order or partitioning.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busbar.functions import energy
from busbar.functions.numbers import parse_decimal, finite_or_null
from busbar.functions.times import calendar_parts
from busbar.operators.distributions import (
    approximate_quartiles,
    column_value_counts,
    lower_medians,
)
from busbar.operators.frames import evaluate_once, union_labelled, with_formulas
from busbar.operators.keys import first_per_key, first_per_member
from busbar.operators.pieces import (
    WEEK_COLUMN,
    repartition_by_key,
    copartition_by_key,
    repartition_by_region_week,
)
from busbar.operators.quality import null_report
from busbar.runtime import run_concurrently, small_frame, store
from busbar.schemas import READING_KEY, WEATHER_VARIABLES
from busbar.storage import warehouse as tables
from busbar.storage.tables import TableSpec
from busbar.storage.warehouse import FUEL_KEY, Warehouse

log = logging.getLogger(__name__)

# Plants draw a little power while idle, so small negative readings are valid.
GENERATION_FLOOR_MWH = -100
DEMAND_PRECEDENCE = ("ingested_at", "demand_mwh", "source")
GENERATION_PRECEDENCE = ("ingested_at", "generation_mwh", "source")
WEATHER_PRECEDENCE = ("ingested_at", *WEATHER_VARIABLES, "source")
# Physically plausible ranges for the weather variables.
WEATHER_RANGE_CHECKS = (
    "temperature_2m BETWEEN -50 AND 60",
    "relative_humidity_2m BETWEEN 0 AND 100",
    "shortwave_radiation >= 0",
    "wind_speed_10m >= 0",
)
WEATHER_FILLS = "silver/weather_fills"

FillValues = Mapping[str, float]


@dataclass(frozen=True)
class BronzeRows:
    """The three bronze DataFrames that feed the downstream layers."""

    demand: DataFrame
    generation: DataFrame
    weather: DataFrame

    @classmethod
    def from_tables(cls, read_table: Callable[[str], DataFrame]) -> "BronzeRows":
        """Load the bronze tables by name using `read_table`."""
        return cls(
            read_table("bronze_demand"),
            read_table("bronze_generation"),
            read_table("bronze_weather"),
        )

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> "BronzeRows":
        """Load the tables that the bronze job wrote to the warehouse."""
        specs = (tables.BRONZE_DEMAND, tables.BRONZE_GENERATION, tables.BRONZE_WEATHER)
        return cls(*(warehouse.append_only(spec).read_existing() for spec in specs))

    def where(self, condition: str) -> "BronzeRows":
        """Filter each table by a SQL condition."""
        return BronzeRows(
            *(
                df.where(condition)
                for df in (self.demand, self.generation, self.weather)
            )
        )


def _deduplicate_in_week_partitions(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate within region-week partitions, so each row is sorted once, in a task that fits in memory."""
    partitioned_df = repartition_by_region_week(rows)
    if partitioned_df is rows:
        return first_per_key(rows, key, precedence)
    *group_cols, member_col = dict.fromkeys(("region", WEEK_COLUMN, *key))
    return first_per_member(partitioned_df, group_cols, member_col, precedence)


def filter_valid_demand(bronze_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null timestamp and region and positive numeric demand. Duplicate keys may remain."""
    keyed_df = bronze_df.where("timestamp IS NOT NULL AND region IS NOT NULL")
    return evaluate_once(
        keyed_df, demand_mwh=parse_decimal("CAST(demand_mwh AS STRING)")
    ).where("demand_mwh > 0")


def deduplicate_demand(rows: DataFrame) -> DataFrame:
    """Deduplicate valid demand rows by region and timestamp."""
    return first_per_key(rows, READING_KEY, DEMAND_PRECEDENCE)


def clean_demand(bronze_df: DataFrame) -> DataFrame:
    """Return one positive demand reading per region and timestamp, with calendar columns."""
    return with_formulas(
        deduplicate_demand(filter_valid_demand(bronze_df)), calendar_parts("timestamp")
    )


def filter_valid_generation(
    bronze_df: DataFrame, min_mwh: float = GENERATION_FLOOR_MWH
) -> DataFrame:
    """Keep rows with non-null key columns and a finite reading of at least `min_mwh`. Duplicate keys may remain."""
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in FUEL_KEY)
    return bronze_df.where(
        f"{key_not_null} AND {finite_or_null('generation_mwh')} >= {min_mwh}"
    )


def deduplicate_generation(rows: DataFrame) -> DataFrame:
    """Deduplicate generation rows by region, timestamp and raw fuel code."""
    return first_per_key(rows, FUEL_KEY, GENERATION_PRECEDENCE)


def enrich_generation(generation_df: DataFrame) -> DataFrame:
    """Flag renewables, normalise fuel codes and add calendar columns.

    The flag is derived from the raw fuel code: ' sun' becomes 'SUN' but is not counted as renewable.
    """
    fuel_exprs = {
        "is_renewable": energy.is_renewable("fuel_type"),
        "fuel_type": energy.normalize_fuel("fuel_type"),
    }
    return with_formulas(generation_df, {**fuel_exprs, **calendar_parts("timestamp")})


def clean_generation(bronze_df: DataFrame) -> DataFrame:
    """Return one valid, enriched generation reading per region, timestamp and raw fuel code."""
    return enrich_generation(deduplicate_generation(filter_valid_generation(bronze_df)))


def clean_generation_partitioned(bronze_df: DataFrame) -> DataFrame:
    """Clean generation, partitioned so that aggregating fuels by region and timestamp needs no further shuffle."""
    valid_df = filter_valid_generation(bronze_df)
    return _deduplicate_and_enrich_generation(
        valid_df, repartition_by_key(valid_df, READING_KEY)
    )


def clean_readings_copartitioned(
    demand_df: DataFrame, generation_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Clean bronze demand and generation, co-partitioned so that joining them needs no shuffle."""
    valid_generation_df = filter_valid_generation(generation_df)
    demand_df, generation_df = copartition_by_key(
        [filter_valid_demand(demand_df), valid_generation_df], READING_KEY
    )
    return with_formulas(
        deduplicate_demand(demand_df), calendar_parts("timestamp")
    ), _deduplicate_and_enrich_generation(valid_generation_df, generation_df)


def clean_demand_by_week(bronze_df: DataFrame) -> DataFrame:
    """Clean demand, partitioned by region and week so that hourly or daily aggregation needs no further shuffle."""
    deduplicated_df = _deduplicate_in_week_partitions(
        filter_valid_demand(bronze_df), READING_KEY, DEMAND_PRECEDENCE
    )
    return with_formulas(deduplicated_df, calendar_parts("timestamp"))


def clean_generation_by_week(bronze_df: DataFrame) -> DataFrame:
    """Clean generation, partitioned by region and week like `clean_demand_by_week`."""
    return enrich_generation(
        _deduplicate_in_week_partitions(
            filter_valid_generation(bronze_df), FUEL_KEY, GENERATION_PRECEDENCE
        )
    )


def _deduplicate_and_enrich_generation(
    valid_df: DataFrame, partitioned_df: DataFrame
) -> DataFrame:
    """Deduplicate and enrich generation, falling back to an aggregation if key skew prevented repartitioning."""
    if partitioned_df is valid_df:
        return enrich_generation(deduplicate_generation(valid_df))
    return enrich_generation(
        first_per_member(
            partitioned_df, READING_KEY, "fuel_type", GENERATION_PRECEDENCE
        )
    )


def deduplicate_weather(
    bronze_df: DataFrame, deduplicate_fn: Callable[..., DataFrame] = first_per_key
) -> DataFrame:
    """Deduplicate by region and timestamp, before imputation and range checks. Non-finite values become null."""
    # NaN sorts after every number, so measured values take precedence over missing ones.
    nan_fill_exprs = {
        name: f"coalesce({finite_or_null(name)}, DOUBLE('NaN'))"
        for name in WEATHER_VARIABLES
    }
    keyed_df = with_formulas(
        bronze_df.where("timestamp IS NOT NULL AND region IS NOT NULL"), nan_fill_exprs
    )
    deduplicated_df = deduplicate_fn(keyed_df, READING_KEY, WEATHER_PRECEDENCE).select(
        *bronze_df.columns
    )
    return with_formulas(
        deduplicated_df, {name: f"nanvl({name}, NULL)" for name in WEATHER_VARIABLES}
    )


def fill_values_from_frequencies(value_counts_df: DataFrame) -> FillValues:
    """Return each variable's exact median rounded to two decimal places, or 0 if it has no values."""
    medians = dict(
        lower_medians(value_counts_df, "variable")
        .select("variable", F.bround("median", 2))
        .collect()
    )
    return {name: medians.get(name, 0.0) for name in WEATHER_VARIABLES}


def approximate_medians(weather_df: DataFrame) -> DataFrame:
    """Return each variable's value count, null count and approximate median (two decimal places, 0 if no values)."""
    quartiles_df = approximate_quartiles(weather_df, WEATHER_VARIABLES, "variable")
    return quartiles_df.selectExpr(
        "variable",
        "value_count",
        "null_count",
        "coalesce(bround(p50, 2), 0D) AS median",
    )


def compute_weather_fill_values(
    weather_df: DataFrame, exact: bool = True
) -> FillValues:
    """Compute the medians used to impute missing weather values, across all regions and timestamps."""
    if exact:
        return fill_values_from_frequencies(
            column_value_counts(weather_df, WEATHER_VARIABLES, "variable")
        )
    return dict(approximate_medians(weather_df).select("variable", "median").collect())


def fill_values_to_df(spark: SparkSession, fill_values: FillValues) -> DataFrame:
    """Convert fill values to a DataFrame with `variable` and `fill_value` columns."""
    records = [
        {"variable": name, "fill_value": value} for name, value in fill_values.items()
    ]
    return small_frame(spark, records, "variable string, fill_value double")


def impute_and_validate_weather(
    weather_df: DataFrame, fill_values: FillValues
) -> DataFrame:
    """Impute nulls in deduplicated weather, drop out-of-range readings, and add wind, sun and calendar columns."""
    category_exprs = {
        "wind_category": energy.wind_category("wind_speed_10m"),
        "is_sunny": energy.is_sunny("shortwave_radiation"),
    }
    valid_df = weather_df.fillna(dict(fill_values)).where(
        " AND ".join(WEATHER_RANGE_CHECKS)
    )
    return with_formulas(valid_df, {**category_exprs, **calendar_parts("timestamp")})


def clean_weather(
    bronze_df: DataFrame, exact_medians: bool = True
) -> tuple[DataFrame, FillValues]:
    """Deduplicate, impute and validate weather readings, and return them with the fill values used."""
    weather_df = store(
        deduplicate_weather(bronze_df, _deduplicate_in_week_partitions),
        "distinct-weather",
    )
    fill_values = compute_weather_fill_values(weather_df, exact_medians)
    return impute_and_validate_weather(weather_df, fill_values), fill_values


def _overwrite_table(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame
) -> DataFrame:
    table = warehouse.rewritable(spec)
    table.replace(rows)
    warehouse.expose(table)
    return table.read()


def write_demand(warehouse: Warehouse, bronze_df: DataFrame) -> DataFrame:
    """Overwrite the silver demand table and read it back."""
    return _overwrite_table(warehouse, tables.SILVER_DEMAND, clean_demand(bronze_df))


def write_generation(warehouse: Warehouse, bronze_df: DataFrame) -> DataFrame:
    """Overwrite the silver generation table and read it back."""
    return _overwrite_table(
        warehouse, tables.SILVER_GENERATION, clean_generation_partitioned(bronze_df)
    )


def write_weather(
    warehouse: Warehouse, bronze_df: DataFrame, exact_medians: bool = True
) -> DataFrame:
    """Save the fill values, then overwrite the silver weather table and read it back."""
    weather_df, fill_values = clean_weather(bronze_df, exact_medians)
    log.info("Weather fill values: %s", fill_values)
    warehouse.save(WEATHER_FILLS, fill_values_to_df(warehouse.spark, fill_values))
    return _overwrite_table(warehouse, tables.SILVER_WEATHER, weather_df)


def run(warehouse: Warehouse, bronze: BronzeRows, exact_medians: bool = True) -> None:
    """Overwrite the three silver tables concurrently and register them for SQL queries."""
    run_concurrently(
        warehouse.spark,
        lambda: write_generation(warehouse, bronze.generation),
        lambda: write_weather(warehouse, bronze.weather, exact_medians),
        lambda: write_demand(warehouse, bronze.demand),
    )


def report_quality(warehouse: Warehouse, bronze: BronzeRows) -> DataFrame:
    """Save and return the row and null counts of every column before and after cleaning."""
    bronze_dfs = {f"bronze_{name}": df for name, df in vars(bronze).items()}
    specs = (tables.SILVER_DEMAND, tables.SILVER_GENERATION, tables.SILVER_WEATHER)
    silver_dfs = {
        spec.full_name: warehouse.rewritable(spec).read_existing() for spec in specs
    }
    reports = {name: null_report(df) for name, df in (bronze_dfs | silver_dfs).items()}
    return warehouse.save(
        "silver/quality_report", union_labelled(reports, "table_name")
    )
