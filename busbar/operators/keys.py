"""Key-based deduplication, filtering and sampling."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the first row by `order` and breaking ties on the remaining columns.

    Uses an aggregate rather than a window so that duplicates are combined map-side, before the shuffle.
    """
    sort_cols = [*order, *(name for name in rows.columns if name not in (*key, *order))]
    deduped_df = rows.groupBy(*key).agg(F.min(F.struct(*sort_cols)).alias("winner"))
    return deduped_df.selectExpr(
        *(f"`{name}`" if name in key else f"winner.`{name}`" for name in rows.columns)
    )


def first_per_member(
    rows: DataFrame, group_cols: Sequence[str], member_col: str, order: Sequence[str]
) -> DataFrame:
    """Deduplicate like `first_per_key` on `group_cols` and a non-null `member_col`, in one pass over sorted rows.

    There is no map-side aggregation, so use this only when groups are known to be small and not skewed.
    """
    sort_cols = [
        member_col,
        *order,
        *(
            name
            for name in rows.columns
            if name not in (*group_cols, member_col, *order)
        ),
    ]
    # Lead with a hash because Spark sorts fastest when the first sort key has few ties.
    previous = F.lag(member_col).over(
        Window.partitionBy(F.xxhash64(*group_cols), *group_cols).orderBy(*sort_cols)
    )
    return (
        rows.withColumn("_previous", previous)
        .where(f"_previous IS DISTINCT FROM `{member_col}`")
        .drop("_previous")
    )


def filter_new_rows(
    rows: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `existing_df`. Keys containing a null never match."""
    return rows.join(existing_df.select(*key).distinct(), list(key), "left_anti")


def earliest_new_rows(
    rows: DataFrame, existing_df: DataFrame, key: Sequence[str], arrival_col: str
) -> DataFrame:
    """Return the earliest rows by `arrival_col` for each key not in `existing_df`, including ties and duplicates.

    Only the aggregated keys are joined to the existing keys. The full rows are selected with a semi join rather
    than a window because Spark can split a skewed join key across tasks.
    """
    earliest_df = filter_new_rows(
        rows.groupBy(*key).agg(F.min(arrival_col).alias(arrival_col)), existing_df, key
    )
    return rows.join(earliest_df, [*key, arrival_col], "left_semi")


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its `row_count`. Nulls are treated as equal."""
    return (
        rows.groupBy(*key).agg(F.count("*").alias("row_count")).where("row_count > 1")
    )


def shuffle_order(key: Sequence[str], seed: int) -> Column:
    """Return a pseudo-random sort key that depends only on `key` and `seed`, so it is stable across retries."""
    return F.xxhash64(F.lit(seed), *key)


def sample_rows(
    rows: DataFrame, key: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample exactly `sample_size` uniquely keyed rows (or all, if fewer), regardless of partitioning.

    A plain top-k would send `sample_size` rows from every partition to one task. Instead, `rows` is counted and
    prefiltered to the lowest hash values. The filter keeps about twice the required rows; the probability of
    keeping too few is below 1e-40.
    """
    key_hash = shuffle_order(key, seed)
    fraction = min(Fraction(2 * sample_size + 200, max(rows.count(), 1)), 1)
    max_hash = math.floor(fraction * 2**64) - 2**63 - 1
    return rows.where(key_hash <= max_hash).orderBy(key_hash, *key).limit(sample_size)
