"""Range partitioning of ordered rows into chunks of similar size.

A window partitioned by region processes each region in one task, regardless of its size. Operators built
on this module partition their windows by chunk instead, then correct for the chunk boundaries. Boundaries
are quantiles of the data, so neither a skewed group nor a burst within it produces an oversized chunk. They
are computed before the main job starts, so chunk assignment is deterministic across task retries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from busbar.functions.literals import text_literal
from busbar.operators.frames import evaluate_once, with_formulas
from busbar.runtime import map_concurrently

# Groups with at most this many rows are never worth splitting.
SMALL_GROUP_SETTING = "spark.busbar.smallGroupRows"
SMALL_GROUP_ROWS = 30_000
# Groups above this size are always split, regardless of the session's shuffle partition count.
LARGE_GROUP_ROWS = 4_000_000

# Together these limit the sample collected to choose boundaries and the number of boundaries sent to each task.
MAX_CHUNKS = 32_768
SAMPLES_PER_CHUNK = 16
CHUNKS_PER_TASK = 4
# Number of readings a task can sort or aggregate in memory without spilling.
IN_MEMORY_ROWS = 600_000
WEEK_COLUMN = "_week"

_LOSSLESS_JSON_OPTIONS = "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"


@dataclass(frozen=True)
class Cuts:
    """Range boundaries as ascending JSON-encoded keys, embedded in the query plan as literals."""

    key_type: StructType
    keys: Sequence[str]

    @classmethod
    def gather(cls, keys_df: DataFrame, every: int = 1) -> "Cuts":
        """Sort `keys_df` and collect each `every`-th key as a boundary. The caller must keep `keys_df` small."""
        sorted_expr = f"sort_array(collect_list(struct({', '.join(keys_df.columns)})))"
        bounds_expr = (
            f"filter({sorted_expr}, (key, place) -> (place + 1) % {every} = 0)"
        )
        [bounds] = keys_df.selectExpr(
            f"transform({bounds_expr}, key -> to_json(key, {_LOSSLESS_JSON_OPTIONS}))"
        ).first()
        return cls(keys_df.schema, bounds)

    def count_passed(
        self, rows: DataFrame, name: str, skip: Column | None = None
    ) -> DataFrame:
        """Add column `name` with the number of boundaries at or before each row's key, or null where `skip` is true.

        The binary search is unrolled into one projection per level so that Spark can generate code for it. A loop
        over an array would be interpreted and several times slower.
        """
        key = f"struct({', '.join(self.key_type.names)})"
        search_df = rows.withColumn(
            "_branch", F.lit(0) if skip is None else F.when(skip, None).otherwise(0)
        )
        for power in reversed(range(len(self.keys).bit_length())):
            stride = 2**power
            level = text_literal(f"[{','.join(self.keys[stride - 1 :: 2 * stride])}]")
            mid = f"get(from_json({level}, 'array<{self.key_type.simpleString()}>', {_LOSSLESS_JSON_OPTIONS}), _branch)"
            search_df = with_formulas(
                search_df, {"_branch": f"2 * _branch + IF({mid} <= {key}, 1, 0)"}
            )
        return evaluate_once(search_df, **{name: "_branch"}).drop("_branch")


def _max_rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return the largest group one task should process: the average rows per task, clamped to the size thresholds."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    num_tasks = max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)
    return max(
        _get_small_group_threshold(spark),
        min(total_rows // num_tasks, LARGE_GROUP_ROWS),
    )


def _get_small_group_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(SMALL_GROUP_SETTING, str(SMALL_GROUP_ROWS)))


def repartition_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition once for all downstream aggregations and joins on `key`, sizing partitions to fit in memory.

    With mostly unique keys, map-side aggregation only adds another sort and spill. If sampling detects a hot key,
    `rows` is returned unchanged so that map-side aggregation can reduce that key before the shuffle.
    """
    return copartition_by_key([rows], key)[0]


def estimate_size_and_skew(rows: DataFrame, key: Sequence[str]) -> tuple[float, bool]:
    """Use a sample to estimate the row count and whether any `key` exceeds the per-task row limit."""
    fraction = min(
        1.0, SAMPLES_PER_CHUNK / _get_small_group_threshold(rows.sparkSession)
    )
    counts_df = rows.select(*key).sample(fraction, seed=0).groupBy(*key).count()
    total_rows, max_group_rows = (
        (n or 0) / fraction
        for n in counts_df.agg(F.sum("count"), F.max("count")).first()
    )
    return total_rows, max_group_rows > _max_rows_per_task(
        rows.sparkSession, int(total_rows)
    )


def copartition_by_key(dfs: Sequence[DataFrame], key: Sequence[str]) -> list[DataFrame]:
    """Repartition join inputs like `repartition_by_key`, using the partition count required by the largest."""
    spark = dfs[0].sparkSession
    sizes, skew_flags = zip(
        *map_concurrently(spark, lambda rows: estimate_size_and_skew(rows, key), dfs)
    )
    return [
        df if is_skewed else repartition_for_size(df, key, max(sizes))
        for df, is_skewed in zip(dfs, skew_flags)
    ]


def repartition_for_size(rows: DataFrame, key: Sequence[str], size: float) -> DataFrame:
    """Repartition about `size` rows by a non-skewed `key` so that each partition fits in memory."""
    num_partitions = math.ceil(size / IN_MEMORY_ROWS)
    args = (
        (num_partitions, *key)
        if num_partitions > rows.sparkSession.sparkContext.defaultParallelism
        else key
    )
    return rows.repartition(*args)


def repartition_by_region_week(readings: DataFrame) -> DataFrame:
    """Add `WEEK_COLUMN` and repartition by region and week. Return `readings` unchanged if that key is skewed.

    Adjacent readings stay in the same partition, so compression does not degrade as the partition count grows.
    """
    with_week_df = with_formulas(
        readings, {WEEK_COLUMN: "unix_date(CAST(timestamp AS DATE)) DIV 7"}
    )
    repartitioned_df = repartition_by_key(with_week_df, ("region", WEEK_COLUMN))
    return readings if repartitioned_df is with_week_df else repartitioned_df


def repartition_for_chunks(rows: DataFrame, num_chunks: int, *keys: str) -> DataFrame:
    """Repartition for a window over `keys` if `num_chunks` needs more than the session's shuffle partitions."""
    num_partitions = num_chunks // CHUNKS_PER_TASK
    has_enough_partitions = num_partitions <= int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return rows if has_enough_partitions else rows.repartition(num_partitions, *keys)


def compute_chunk_size(spark: SparkSession, total_rows: int) -> float:
    """Return the target rows per chunk, aiming for several chunks per task and at most `MAX_CHUNKS` in total."""
    return max(
        _max_rows_per_task(spark, total_rows) / CHUNKS_PER_TASK, total_rows / MAX_CHUNKS
    )


def compute_chunk_size_if_skewed(
    rows: DataFrame, group_cols: Sequence[str]
) -> float | None:
    """Return the chunk size for `rows`, or None if every group already fits in one task."""
    total_rows, max_group_rows = (
        rows.groupBy(*group_cols).count().agg(F.sum("count"), F.max("count")).first()
    )
    if not total_rows or max_group_rows <= _max_rows_per_task(
        rows.sparkSession, total_rows
    ):
        return None
    return compute_chunk_size(rows.sparkSession, total_rows)


def compute_range_bounds(keys_df: DataFrame, size: float) -> Cuts:
    """Compute boundaries that split `keys_df`, ordered by all its columns, into chunks of about `size` rows."""
    return Cuts.gather(
        keys_df.sample(min(1.0, SAMPLES_PER_CHUNK / size), seed=0),
        every=SAMPLES_PER_CHUNK,
    )
