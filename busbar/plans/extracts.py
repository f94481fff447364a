"""Bronze extracts for downstream teams: a lookback window and a chronological export."""

import math
from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busbar.functions.literals import time_literal
from busbar.operators.frames import summarize, with_formulas
from busbar.operators.ordering import TotalOrder
from busbar.runtime import map_concurrently
from busbar.sources.feeds import ALL_FEEDS
from busbar.sources.weather import FORECAST_DAYS
from busbar.storage.tables import TableSpec
from busbar.storage.warehouse import BRONZE_WEATHER, Warehouse

ROWS_PER_FILE = 2_000_000
# Spark pads part file numbers to five digits; beyond that, lexicographic order no longer matches numeric order.
MAX_FILES = 100_000


@dataclass(frozen=True)
class LookbackWindow:
    """The time range that a run at `as_of` requests from its sources. Both bounds are inclusive."""

    as_of: datetime
    days_back: int = 30
    days_forward: int = FORECAST_DAYS

    def bounds(self, table_name: str) -> tuple[datetime, datetime]:
        """Return (start, end): whole days through the forecast horizon for weather, else whole hours up to `as_of`."""
        lookback = timedelta(days=self.days_back)
        if table_name == BRONZE_WEATHER.full_name:
            last_day = self.as_of + timedelta(days=self.days_forward)
            return datetime.combine(self.as_of - lookback, time.min), datetime.combine(
                last_day, time.max
            )
        as_of_hour = self.as_of.replace(minute=0, second=0, microsecond=0)
        return as_of_hour - lookback, as_of_hour

    def select(self, table_name: str, df: DataFrame) -> DataFrame:
        """Filter a bronze table to the window. The predicate is pushed down to the file scan."""
        start, end = self.bounds(table_name)
        return df.where(
            f"timestamp >= {time_literal(start)} AND timestamp <= {time_literal(end)}"
        )


def read_lookback_partitions(
    warehouse: Warehouse, window: LookbackWindow
) -> dict[str, DataFrame]:
    """Read the bronze partitions that overlap the window, keyed by table name."""

    def read_partitions(spec: TableSpec) -> DataFrame:
        start, end = window.bounds(spec.full_name)
        return warehouse.append_only(spec).read_span(start.date(), end.date())

    return {feed.table.full_name: read_partitions(feed.table) for feed in ALL_FEEDS}


def extract_lookback(
    warehouse: Warehouse, bronze_tables: dict[str, DataFrame], window: LookbackWindow
) -> dict[str, DataFrame]:
    """Write each table's rows inside the window, unchanged, to `extracts/lookback/` and read them back."""

    def extract_table(table_name: str) -> DataFrame:
        return warehouse.save(
            f"extracts/lookback/{table_name}",
            window.select(table_name, bronze_tables[table_name]),
        )

    return dict(
        zip(
            bronze_tables,
            map_concurrently(warehouse.spark, extract_table, bronze_tables),
        )
    )


def sort_and_index_by_time(
    load_df: DataFrame, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Number load readings by timestamp, country and value (nulls last), range-partitioned by position.

    Duplicate rows are collapsed into one row with a count before ranking. They are exploded again only after
    their position range has been split across partitions, so heavily duplicated rows do not cause skew.
    """
    sort_columns = ("timestamp", "country", "load_mw")
    readings_df = with_formulas(load_df, {"load_mw": "nanvl(load_mw, NULL)"})
    counts_df = with_formulas(
        summarize(readings_df, sort_columns, copies="count(*)"),
        {f"no_{name}": f"{name} IS NULL" for name in sort_columns},
    )
    total_order = TotalOrder.of(
        counts_df,
        [key for name in sort_columns for key in (f"no_{name}", name)],
        weight="copies",
    )

    parallelism = load_df.sparkSession.sparkContext.defaultParallelism
    num_files = min(
        max(math.ceil(total_order.size / rows_per_file), parallelism), MAX_FILES
    )
    rows_per_partition = max(math.ceil(total_order.size / num_files), 1)
    return (
        total_order.numbered()
        .selectExpr(
            *sort_columns, "position - copies + 1 AS run_start", "position AS run_end"
        )
        .selectExpr(
            "*",
            f"explode(sequence((run_start - 1) DIV {rows_per_partition}, (run_end - 1) DIV {rows_per_partition})) AS file",
        )
        .repartitionById(num_files, F.col("file").cast("int"))
        .selectExpr(
            f"explode(sequence(greatest(run_start, file * {rows_per_partition} + 1), "
            f"least(run_end, (file + 1) * {rows_per_partition}))) AS position",
            *sort_columns,
        )
        .sortWithinPartitions("position")
    )


def export_load(warehouse: Warehouse, load_df: DataFrame) -> DataFrame:
    """Write `extracts/load_in_time_order`. Reading its files in name order yields rows sorted by position."""
    return warehouse.save(
        "extracts/load_in_time_order", sort_and_index_by_time(load_df)
    )
