"""Pearson correlations over pairwise-complete observations."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from busbar.functions.literals import array_literal
from busbar.operators.frames import summarize

_MOMENTS = (
    "n",
    "mean_x",
    "mean_y",
    "xx",
    "yy",
    "xy",
    "min_x",
    "max_x",
    "min_y",
    "max_y",
)


def _partition_moments(
    batches: Iterable[pa.RecordBatch], num_cols: int
) -> Iterator[pa.RecordBatch]:
    """Compute one row of `_MOMENTS` per column pair (`a`, `b`); `xx`, `yy` and `xy` are centered sums of products.

    Rows with the same null mask form a dense matrix, whose co-moments take one matrix multiplication. Entry [a, b]
    of each accumulator describes column a over the rows where b is also present.
    """
    counts, means, sum_squares, sum_products = np.zeros((4, num_cols, num_cols))
    mins = np.full((num_cols, num_cols), np.inf)
    maxs = np.full((num_cols, num_cols), -np.inf)
    for batch in filter(len, batches):
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        null_masks = np.packbits(np.isnan(values), axis=1)
        order = np.lexsort(null_masks.T)
        for rows in np.split(
            values[order],
            np.flatnonzero(np.diff(null_masks[order], axis=0).any(axis=1)) + 1,
        ):
            non_null_cols = np.flatnonzero(~np.isnan(rows[0]))
            dense = rows[:, non_null_cols]
            idx = np.ix_(non_null_cols, non_null_cols)
            mean = dense.mean(axis=0)
            comoments = (dense - mean).T @ (dense - mean)
            delta = mean[:, None] - means[idx]
            weight = len(dense) / (counts[idx] + len(dense))
            sum_squares[idx] += (
                np.diag(comoments)[:, None] + delta * delta * counts[idx] * weight
            )
            sum_products[idx] += comoments + delta * delta.T * counts[idx] * weight
            means[idx] += delta * weight
            counts[idx] += len(dense)
            mins[idx] = np.minimum(mins[idx], dense.min(axis=0)[:, None])
            maxs[idx] = np.maximum(maxs[idx], dense.max(axis=0)[:, None])
    a, b = np.nonzero(counts)
    moments = (
        counts,
        means,
        means.T,
        sum_squares,
        sum_squares.T,
        sum_products,
        mins,
        maxs,
        mins.T,
        maxs.T,
    )
    yield pa.record_batch(
        {"a": a, "b": b}
        | {name: matrix[a, b] for name, matrix in zip(_MOMENTS, moments)}
    )


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute `pair_count` and `correlation` for each column pair, treating NaN as missing.

    The correlation is null if either column is constant. Only a few small matrices per task are shuffled.
    """
    columns = sorted({name for pair in pairs for name in pair})
    pair_indices = [{"a": columns.index(a), "b": columns.index(b)} for a, b in pairs]
    pairs_expr = f"inline({array_literal(pair_indices, 'struct<a:int,b:int>')})"

    def pooled_sum(left: str, right: str) -> str:
        return f"sum({left}{right} + n * offset_{left} * offset_{right})"

    window = "OVER (PARTITION BY a, b)"
    offsets = (
        f"mean_{axis} - sum(n * mean_{axis}) {window} / sum(n) {window} AS offset_{axis}"
        for axis in "xy"
    )
    partial_moments_df = df.selectExpr(
        *(f"CAST(`{name}` AS DOUBLE)" for name in columns)
    ).mapInArrow(
        lambda batches: _partition_moments(batches, len(columns)),
        f"a long, b long, {', '.join(f'{name} double' for name in _MOMENTS)}",
    )
    stats_df = summarize(
        partial_moments_df.selectExpr("*", *offsets),
        ["a", "b"],
        pair_count="BIGINT(sum(n))",
        varies="min(min_x) < max(max_x) AND min(min_y) < max(max_y)",
        pearson=f"try_divide({pooled_sum('x', 'y')}, sqrt({pooled_sum('x', 'x')}) * sqrt({pooled_sum('y', 'y')}))",
    )
    return (
        df.sparkSession.sql(f"SELECT {pairs_expr}")
        .join(stats_df, ["a", "b"], "left")
        .selectExpr(
            f"{array_literal(columns)}[a] AS feature_a",
            f"{array_literal(columns)}[b] AS feature_b",
            "coalesce(pair_count, 0) AS pair_count",
            "IF(varies, IF(a = b OR abs(pearson) > 1, sign(pearson), pearson), NULL) AS correlation",
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `correlations` for every ordered column pair by computing the upper triangle and mirroring it."""
    triangle_df = correlations(df, list(combinations_with_replacement(columns, 2)))
    symmetric_pairs = "array(struct(feature_a, feature_b), struct(feature_b AS feature_a, feature_a AS feature_b))"
    return triangle_df.selectExpr(
        f"inline(array_distinct({symmetric_pairs}))", "pair_count", "correlation"
    )
