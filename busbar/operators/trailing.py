"""Trailing windows with a fixed row lookback over time series of any length."""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busbar.operators.frames import with_formulas
from busbar.operators.pieces import (
    IN_MEMORY_ROWS,
    Cuts,
    compute_range_bounds,
    compute_chunk_size_if_skewed,
    repartition_for_chunks,
)
from busbar.runtime import materialize

# Approximate fraction of a large chunk that is replicated into the next chunk.
OVERLAP_FRACTION = 0.04
# Lets Spark join DataFrames co-partitioned on a subset of the join keys without another shuffle.
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": False}


@dataclass(frozen=True)
class TrailingWindow:
    """A time-ordered window over each series, with access to at least `lookback` preceding rows.

    Long series are processed in chunks. At least `lookback` rows at the end of each chunk are replicated into
    the next, so the result exactly matches an unchunked window. The boundaries in `marks` alternate between
    the start of an overlap and the start of the next chunk.
    """

    series: str
    time: str
    lookback: int
    marks: Cuts | None

    @classmethod
    def over(
        cls,
        df: DataFrame,
        lookback: int,
        series_col: str = "region",
        time_col: str = "timestamp",
        drawn_from: DataFrame | None = None,
    ) -> "TrailingWindow":
        """Build a window sized for the series in `df`, reusable on any DataFrame with one row per key of `df`.

        If `df` is an expensive selection from a table, pass the table as `drawn_from` to check it for skew instead.
        """
        chunk_size = compute_chunk_size_if_skewed(
            df if drawn_from is None else drawn_from, [series_col]
        )
        if chunk_size is None:
            return cls(series_col, time_col, lookback, None)

        # A range containing `lookback` sampled keys contains at least that many rows, so a sample is enough
        # to choose safe overlap boundaries.
        fraction = min(1.0, lookback / (OVERLAP_FRACTION * chunk_size))
        sample_df = materialize(
            df.select(series_col, time_col).sample(fraction, seed=1).distinct()
        )
        chunk_window = Window.partitionBy("stretch")
        bounds_df = (
            compute_range_bounds(sample_df, chunk_size * fraction)
            .count_passed(sample_df, "stretch")
            .withColumn(
                "place", F.row_number().over(chunk_window.orderBy(series_col, time_col))
            )
            .where(F.col("place") <= lookback + 1)
            .withColumn("last_place", F.max("place").over(chunk_window))
            .where(
                f"stretch > 0 AND last_place = {lookback + 1} AND place IN (1, last_place)"
            )
        )
        return cls(
            series_col,
            time_col,
            lookback,
            Cuts.gather(bounds_df.select(series_col, time_col)),
        )

    def apply(
        self, df: DataFrame, add_columns: Callable[[DataFrame, str], DataFrame]
    ) -> DataFrame:
        """Call `add_columns(df, window)`, where `window` is the SQL window specification for `OVER (...)`."""
        if self.marks is not None:
            df = repartition_for_chunks(
                self._overlapping(df), len(self.marks.keys) // 2, "_piece", self.series
            )
        return self.apply_to_dealt(df, add_columns)

    @property
    def piece_columns(self) -> tuple[str, ...]:
        """The chunk columns added by `deal`. Include them in every grouping key and join key on its output."""
        return () if self.marks is None else ("_piece", "_marks")

    def deal(self, df: DataFrame, num_readings: int) -> DataFrame:
        """Repartition `df` by the window's partition keys, with enough partitions for `num_readings` rows.

        With `COPARTITIONED_JOIN_CONF`, downstream aggregations, joins and `apply_to_dealt` need no further shuffle.
        """
        min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunked_df = df if self.marks is None else self._overlapping(df)
        return chunked_df.repartition(
            max(min_partitions, math.ceil(num_readings / IN_MEMORY_ROWS)),
            *self._groups(),
        )

    def apply_to_dealt(
        self, df: DataFrame, add_columns: Callable[[DataFrame, str], DataFrame]
    ) -> DataFrame:
        """Apply the window to a DataFrame that already has the `piece_columns`."""
        result_df = add_columns(
            df, f"PARTITION BY {', '.join(self._groups())} ORDER BY {self.time}"
        )
        return (
            result_df
            if self.marks is None
            else result_df.where("_piece = _marks DIV 2").drop(*self.piece_columns)
        )

    def _groups(self) -> tuple[str, ...]:
        return (self.series,) if self.marks is None else ("_piece", self.series)

    def _overlapping(self, df: DataFrame) -> DataFrame:
        chunk_expr = "explode(sequence(_marks DIV 2, (_marks + 1) DIV 2)) AS _piece"
        # A series without a boundary is not split, so its rows can skip the binary search.
        split_series = dict.fromkeys(
            json.loads(key).get(self.series) for key in self.marks.keys
        )
        indexed_df = self.marks.count_passed(
            df, "_marks", skip=~F.col(self.series).isin(*split_series)
        )
        return indexed_df.fillna({"_marks": 0}).selectExpr("*", chunk_expr)


def with_lags(
    df: DataFrame, window: str, lags: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add a lag column for each named `(column, offset)`, with null where no row exists at that offset."""
    return with_formulas(
        df,
        {
            name: f"lag({column}, {offset}) OVER ({window})"
            for name, (column, offset) in lags.items()
        },
    )


@dataclass(frozen=True)
class RollingStatistic:
    """The 'mean', sample 'std' or 'max' of a column's non-null values in the last `size` rows."""

    statistic: str
    column: str
    size: int


# Partial aggregates required for each statistic; `spread` is the sum of squared deviations from the mean.
_PARTIAL_AGGREGATES = {
    "mean": ("count", "sum"),
    "std": ("count", "sum", "spread"),
    "max": ("max",),
}
_PARTIAL_AGGREGATE_SQL = {
    "count": "count({column}) OVER ({frame})",
    "sum": "coalesce(sum({column}) OVER ({frame}), 0D)",
    "spread": "coalesce(regr_sxx({column}, {column}) OVER ({frame}), 0D)",
    "max": "max({column}) OVER ({frame})",
}
_FINAL_AGGREGATE_SQL = {
    "mean": "try_divide({frame}_sum, {frame}_count)",
    "std": "IF({frame}_count > 1, sqrt(try_divide({frame}_spread, {frame}_count - 1)), NULL)",
    "max": "{frame}_max",
}


def with_rolling_stats(
    df: DataFrame, window: str, statistics: Mapping[str, RollingStatistic]
) -> DataFrame:
    """Add each named rolling statistic. Window frames include the current row and may be incomplete.

    Spark recomputes a sliding frame for every row. To reduce that cost, a frame whose size is a multiple of a
    smaller one merges that frame's partial aggregates, e.g. a week from seven days and a day from four six-row
    blocks. Unlike with a running total, rounding errors and extreme values never affect results outside their frame.
    """
    input_cols = df.columns
    aggs_by_size: dict[int, set[tuple[str, str]]] = {}
    for stat in statistics.values():
        aggs_by_size.setdefault(stat.size, set()).update(
            (stat.column, agg) for agg in _PARTIAL_AGGREGATES[stat.statistic]
        )

    def find_block_size(size: int) -> int | None:
        return max(
            (other for other in aggs_by_size if other < size and size % other == 0),
            default=None,
        )

    for size in sorted(aggs_by_size, reverse=True):
        if block_size := find_block_size(size):
            aggs_by_size[block_size] |= aggs_by_size[size]

    for size in sorted(aggs_by_size):
        aggs = sorted(aggs_by_size[size])
        block_size = find_block_size(size)
        df = (
            _merge_block_aggregates(df, window, aggs, size, block_size)
            if block_size
            else _with_partial_aggregates(df, window, aggs, size)
        )

    final_exprs = (
        f"{_FINAL_AGGREGATE_SQL[stat.statistic].format(frame=_frame_prefix(stat.column, stat.size))} AS {name}"
        for name, stat in statistics.items()
    )
    return df.selectExpr(*input_cols, *final_exprs)


def _frame_prefix(column: str, size: int, offset: int = 0) -> str:
    """Return the temporary column prefix for the frame of `size` rows ending `offset` rows before the current row."""
    return f"_{column}_{size}_{offset}"


def _with_partial_aggregates(
    df: DataFrame, window: str, aggs: Sequence[tuple[str, str]], size: int
) -> DataFrame:
    frame = f"{window} ROWS {size - 1} PRECEDING"
    agg_exprs = (
        f"{_PARTIAL_AGGREGATE_SQL[agg].format(column=column, frame=frame)} AS {_frame_prefix(column, size)}_{agg}"
        for column, agg in aggs
    )
    return df.selectExpr("*", *agg_exprs)


def _merge_block_aggregates(
    df: DataFrame,
    window: str,
    aggs: Sequence[tuple[str, str]],
    size: int,
    block_size: int,
) -> DataFrame:
    lag_exprs, merge_exprs = [], []
    for column, agg in aggs:
        blocks = [
            _frame_prefix(column, block_size, offset)
            for offset in range(0, size, block_size)
        ]
        lag_default = "NULL" if agg == "max" else "0"
        lag_exprs += [
            f"lag({blocks[0]}_{agg}, {index * block_size}, {lag_default}) OVER ({window}) AS {prefix}_{agg}"
            for index, prefix in enumerate(blocks[1:], start=1)
        ]
        merge_exprs.append(
            f"{_merge_partial_sql(agg, blocks)} AS {_frame_prefix(column, size)}_{agg}"
        )
    return df.selectExpr("*", *lag_exprs).selectExpr(*df.columns, *merge_exprs)


def _merge_partial_sql(agg: str, blocks: Sequence[str]) -> str:
    def sum_blocks(suffix: str) -> str:
        return " + ".join(f"{block}_{suffix}" for block in blocks)

    if agg == "max":
        return f"greatest({', '.join(f'{block}_max' for block in blocks)})"
    if agg == "spread":
        mean = f"({sum_blocks('sum')}) / greatest({sum_blocks('count')}, 1)"
        ss_between = (
            f"{block}_count * pow({block}_sum / greatest({block}_count, 1) - {mean}, 2)"
            for block in blocks
        )
        return " + ".join([sum_blocks("spread"), *ss_between])
    return sum_blocks(agg)
