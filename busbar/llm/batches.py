"""Split Spark's Arrow batches into small blocks for NumPy processing, to bound per-task memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from busbar.llm.arrays import byte_lengths, sizes_to_offsets, chunk_ranges, run_offsets
from busbar.runtime import settle_worker

BLOCK_BYTES = 2**18
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 256


class _PickleByValue:
    """Serializes a value and its classes with cloudpickle, like a task closure. Unpickles as the wrapped value."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size without requiring this package to be installed on the executors."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of about `BLOCK_BYTES`, measured over the given non-null text columns. Texts are never split."""
    settle_worker()
    for batch in batches:
        row_sizes = sum(
            (byte_lengths(batch[column]) for column in columns), np.int64(ROW_BYTES)
        )
        for start, stop in chunk_ranges(row_sizes, BLOCK_BYTES):
            yield batch.slice(start, stop - start)


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_columns: Column,
) -> Column:
    """Apply `func` as an Arrow UDF to blocks of a non-null text column and any extra columns."""

    def apply_to_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in iter_text_blocks(
            map(pa.RecordBatch.from_struct_array, batches), "text"
        ):
            yield func(*block.columns)

    udf_input = F.struct(
        text.alias("text"),
        *(column.alias(f"other_{i}") for i, column in enumerate(extra_columns)),
    )
    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its result and evaluate it twice.
    return F.arrow_udf(apply_to_blocks, return_type).asNondeterministic()(udf_input)


def iter_group_blocks(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    target_size: int,
    get_row_sizes: Callable[[pa.RecordBatch], np.ndarray] = lambda batch: np.ones(
        len(batch), int
    ),
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield whole groups in blocks of about `target_size`, with group offsets. Expects rows sorted by numeric `keys`."""
    pending = None
    for batch in filter(len, batches):
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        starts = run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
        for first, stop in chunk_ranges(
            np.diff(sizes_to_offsets(get_row_sizes(batch))[starts]), target_size
        ):
            yield batch.slice(starts[first], starts[stop] - starts[first]), starts[
                first : stop + 1
            ] - starts[first]
        pending = batch.slice(starts[-1])
    if pending is not None:
        yield pending, np.array([0, len(pending)])
