"""Row numbers and running totals that avoid moving an entire table or large group to a single partition."""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busbar.functions.literals import array_literal
from busbar.operators.frames import summarize, with_formulas
from busbar.operators.pieces import (
    Cuts,
    compute_range_bounds,
    compute_chunk_size,
    compute_chunk_size_if_skewed,
)
from busbar.runtime import store


@dataclass(frozen=True)
class TotalOrder:
    """Global 1-based row positions for a DataFrame, ordered by columns that uniquely identify a row."""

    pieces: DataFrame
    order: tuple[str, ...]
    weight: str
    rows_before_piece: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, order: Sequence[str], weight: str = "1") -> "TotalOrder":
        """Materialize `df`, split it into chunks and compute their offsets. Each row spans `weight` positions."""
        df = store(df, "ordered-rows")
        bounds = compute_range_bounds(
            df.select(*order), compute_chunk_size(df.sparkSession, df.count())
        )
        chunked_df = bounds.count_passed(df, "_piece")
        chunk_sizes = dict(
            summarize(chunked_df, ["_piece"], size=f"sum({weight})").collect()
        )
        offsets = accumulate(
            (chunk_sizes.get(chunk_id, 0) for chunk_id in range(len(bounds.keys) + 1)),
            initial=0,
        )
        return cls(chunked_df, tuple(order), weight, tuple(offsets))

    @property
    def size(self) -> int:
        """The total number of positions."""
        return self.rows_before_piece[-1]

    def numbered(self) -> DataFrame:
        """Return the rows with a `position` column. A weighted row gets the last position it spans."""
        return self._number(self.pieces)

    def cuts_at(self, positions: Sequence[int]) -> Cuts:
        """Return a boundary for each existing position in a short list, sorting only the chunks that contain them."""
        chunk_ids = [
            bisect_left(self.rows_before_piece, position) - 1 for position in positions
        ]
        numbered_df = self._number(self.pieces.where(F.col("_piece").isin(chunk_ids)))
        values = ", ".join(f"{position}L" for position in positions)
        matched_df = numbered_df.where(f"position IN ({values})").selectExpr(
            "*", f"explode(array({values})) AS wanted"
        )
        return Cuts.gather(matched_df.where("position = wanted").select(*self.order))

    def _number(self, chunked_df: DataFrame) -> DataFrame:
        offset = f"{array_literal(self.rows_before_piece, 'bigint')}[_piece]"
        window = f"PARTITION BY _piece ORDER BY {', '.join(self.order)} ROWS UNBOUNDED PRECEDING"
        return with_formulas(
            chunked_df, {"position": f"{offset} + sum({self.weight}) OVER ({window})"}
        ).drop("_piece")


def running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add an inclusive cumulative sum `running_<column>` and a group total `total_<column>` for each of `sum_cols`.

    `order` must uniquely identify a row within its group. Scans `df` several times.
    """
    chunk_size = compute_chunk_size_if_skewed(df, keys)
    if chunk_size is None:
        return _totals_in_window(df, keys, order, sum_cols)

    bounds = compute_range_bounds(df.select(*keys, *order), chunk_size)
    chunked_df = bounds.count_passed(df, "_piece").withColumn(
        "_piece", F.struct("_piece", *keys)
    )
    chunk_sums_df = summarize(
        chunked_df,
        ["_piece", *keys],
        **{column: f"sum({column})" for column in sum_cols},
    )
    offsets_df = _totals_in_window(
        chunk_sums_df, keys, ["_piece"], sum_cols
    ).selectExpr(
        "_piece",
        *(f"running_{column} - {column} AS _before_{column}" for column in sum_cols),
        *(f"total_{column} AS _total_{column}" for column in sum_cols),
    )
    chunk_window = (
        f"PARTITION BY _piece ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING"
    )
    return chunked_df.join(offsets_df, "_piece").selectExpr(
        *df.columns,
        *(
            f"_before_{column} + sum({column}) OVER ({chunk_window}) AS running_{column}"
            for column in sum_cols
        ),
        *(f"_total_{column} AS total_{column}" for column in sum_cols),
    )


def _totals_in_window(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    frames = {
        "running": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{prefix}_{column}": F.sum(column).over(frame)
            for prefix, frame in frames.items()
            for column in sum_cols
        }
    )
