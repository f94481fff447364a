"""Helpers for text spans, represented as zero-based, half-open intervals [`start`, `end`)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busbar.llm.arrays import to_list_array

SPANS_TYPE = "array<struct<start: int, end: int>>"


def span_array(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array of `SPANS_TYPE` in which row `i` holds the spans from `offsets[i]` to `offsets[i + 1]`."""
    bounds = [starts.astype(np.int32), ends.astype(np.int32)]
    return to_list_array(pa.StructArray.from_arrays(bounds, ["start", "end"]), offsets)


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans, returning one row per `keys` group with a sorted `spans` array."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("island", F.count_if("after_gap").over(window))
        .groupBy(*keys, "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end")))
            .cast(SPANS_TYPE)
            .alias("spans")
        )
    )


def array_or_empty(array: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(array, F.array())


def remove_spans(text: Column, spans: Column) -> Column:
    """Return `text` as binary with the given byte spans removed. The spans must be sorted and non-overlapping."""
    data = text.cast("binary")
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(data)))

    def extract_gaps(binary: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(binary, start + 1, end - start).cast(
                "string"
            ),
        )

    # Bind the text to a lambda variable so that it is cast once rather than once per span.
    return F.array_join(F.transform(F.array(data), extract_gaps)[0], "").cast("binary")
