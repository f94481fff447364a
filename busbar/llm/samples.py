"""Deterministic, size-limited text samples for training the classifiers."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from busbar.llm.arrays import to_list_array, lists_to_ragged, offsets_to_row_indices
from busbar.llm.batches import map_texts
from busbar.llm.documents import document_text
from busbar.llm.scratch import store
from busbar.operators.keys import sample_rows
from busbar.runtime import small_frame


@dataclass(frozen=True)
class SampleSize:
    """Sample limits. Sampling stops at `rows` distinct texts or `text_bytes` of text, whichever is reached first."""

    rows: int
    text_bytes: int = 2**26


@dataclass(frozen=True)
class TermCounts:
    """A sparse document-term matrix for `height` texts, in coordinate (COO) format: `rows`, `terms` and `counts`."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    height: int

    @staticmethod
    def of(rows: np.ndarray, terms: np.ndarray, num_rows: int) -> "TermCounts":
        """Build the matrix by counting (row, term) occurrences. Term ids must be below 2 ** 31."""
        keys, counts = np.unique(
            rows << 31 | terms.astype(np.int64), return_counts=True
        )
        return TermCounts(
            keys >> 31,
            (keys & 2**31 - 1).astype(np.int32),
            counts.astype(np.int32),
            num_rows,
        )


def build_text_index(documents: DataFrame) -> DataFrame:
    """Materialise a table of each document's `doc_id`, text hash (`key`) and text length in bytes (`size`)."""
    text = document_text()
    return store(
        documents.select(
            "doc_id", F.xxhash64(text).alias("key"), F.octet_length(text).alias("size")
        ),
        "texts",
    )


def labelled_texts(text_index: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `key`, `size` and mean `label` for each distinct text labelled 0 or 1 in `labels` (`doc_id`, `label`)."""
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("double"))
        .where("label IN (0, 1)")
        .distinct()
    )
    return (
        text_index.join(valid_labels, "doc_id")
        .groupBy("key", "size")
        .agg(F.avg("label").alias("label"))
    )


def sample_texts(texts: DataFrame, size: SampleSize) -> list[Row]:
    """Collect a uniform sample of the distinct `texts`, up to the limits in `size`, sorted by key."""
    sample = sample_rows(texts, ["key"], size.rows, seed=0).collect()
    byte_offsets = accumulate((row.size for row in sample), initial=0)
    return sorted(
        (row for row, offset in zip(sample, byte_offsets) if offset < size.text_bytes),
        key=lambda row: row.key,
    )


def collect_terms(
    documents: DataFrame, keys: list[int], count_terms: Callable[[pa.Array], TermCounts]
) -> TermCounts:
    """Collect term counts for the texts with the given `keys`, one row per distinct key in ascending order."""

    def count_block_terms(texts: pa.Array) -> pa.Array:
        term_counts = count_terms(texts)
        offsets = np.searchsorted(term_counts.rows, np.arange(term_counts.height + 1))
        columns = [
            to_list_array(term_counts.terms, offsets),
            to_list_array(term_counts.counts, offsets),
        ]
        return pa.StructArray.from_arrays(columns, ["terms", "counts"])

    keys_df = small_frame(
        documents.sparkSession, [{"key": key} for key in keys], "key long"
    )
    table = (
        documents.select(
            F.xxhash64(document_text()).alias("key"), document_text().alias("text")
        )
        .join(F.broadcast(keys_df), "key", "left_semi")
        .dropDuplicates(["key"])
        .select(
            "key",
            map_texts(
                count_block_terms, "terms array<int>, counts array<int>", F.col("text")
            ).alias("found"),
        )
        .select("key", "found.*")
        .toArrow()
        .sort_by("key")
    )
    terms, counts = (
        lists_to_ragged(table[name].combine_chunks(), np.int32)
        for name in ("terms", "counts")
    )
    return TermCounts(
        offsets_to_row_indices(terms.offsets).astype(np.int32),
        terms.values,
        counts.values,
        len(table),
    )
