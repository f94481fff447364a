"""Exact substring deduplication with distributed suffix arrays.

A corpus-wide suffix array does not fit on one machine, so suffixes are partitioned by content. A *window* is the
minimum-length substring at a given position, and its *anchor* (minimizer) is its n-gram with the smallest hash. Equal
windows have equal anchors, and consecutive windows usually share one; such a run of windows is a *segment*. Only
segments whose anchor occurs more than once are shuffled. Each task runs a two-stage suffix sort and compares adjacent
suffixes.

A skewed anchor with too many segments for one task, such as one from boilerplate shared by many documents, is salted
across several tasks. Each task emits one copy of every distinct window, and the next pass repartitions those windows
by longer anchors. Hashes only determine where a suffix is sorted, so collisions do not affect the result.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busbar.llm.arrays import (
    HIGH_32_MASK,
    LOW_32_MASK,
    RaggedArray,
    SpanHasher,
    byte_lengths,
    texts_to_bytes,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from busbar.llm.batches import BLOCK_BYTES, iter_group_blocks, map_texts
from busbar.llm.documents import digest, document_text, with_lookup
from busbar.llm.scratch import store
from busbar.llm.spans import merge_spans, array_or_empty, remove_spans

MIN_BYTES = 400
SEGMENTS_PER_ANCHOR = 1_000
SUFFIXES_PER_BATCH = 2**17
COMPARISONS_PER_BATCH = 2**10

_ANCHOR_RUNS_TYPE = (
    "array<struct<anchor: long, start: int, windows: int, occurrences: int>>"
)
# Appended to each segment so that an S-type suffix (smaller than its successor) occurs before the next segment.
_SEPARATOR = np.array([0x00, 0xFF], np.uint8)


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_bytes` bytes that occurs more than once.

    All occurrences are removed, including the first. Matches are found in the original input; they may overlap or
    fall within one document, but never cross document boundaries. Adds the columns `spans` (the maximal removed byte
    ranges), `kept_bytes` and `kept_text`, in which a partially removed character becomes a replacement character.
    Null texts are treated as empty, ids are ignored, and a duplicate row counts as another occurrence.
    `segments_per_anchor` limits memory per task and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("A repeated string has at least one byte.")
    text = document_text()
    slack = 3 * min_bytes // 4
    anchor_sizes = (min_bytes - slack, min_bytes - slack // 20, min_bytes, min_bytes)
    texts = documents.select(
        digest(text).alias("digest"), text.cast("binary").alias("data")
    )
    repeated = _repeated_spans(texts, min_bytes, anchor_sizes, segments_per_anchor)
    return (
        with_lookup(
            documents,
            store(merge_spans(repeated, ["digest"]), "repeated-bytes"),
            digest=digest(text),
        )
        .withColumn("spans", array_or_empty("spans"))
        .withColumn("kept_bytes", remove_spans(text, F.col("spans")))
        .withColumn("kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string")))
    )


def _repeated_spans(
    texts: DataFrame, length: int, anchor_sizes: Sequence[int], max_segments: int
) -> DataFrame:
    """Return spans (`digest`, `start`, `end`) covering the repeated windows in `texts` (`digest`, `data`)."""
    runs = map_texts(
        partial(_anchor_runs, SpanHasher(), length, anchor_sizes[0]),
        _ANCHOR_RUNS_TYPE,
        F.col("data"),
    )
    texts = texts.where(F.length("data") >= length)
    distinct_texts = store(
        texts.select("digest", F.length("data").alias("size"), runs.alias("runs"))
        .groupBy("digest", "size")
        .agg(F.count("*").alias("copies"), F.first("runs").alias("runs")),
        "anchors",
    )
    segments = _shared_segments(
        texts, distinct_texts.select("digest", F.inline("runs")), length
    )
    # In the last pass each text is a single distinct window, so two share an anchor only on a hash collision.
    num_salts = (
        F.ceil(F.col("segments") / max_segments) if anchor_sizes[1:] else F.lit(1)
    )
    group_key = F.xxhash64("anchor", F.pmod(F.xxhash64("digest", "start"), num_salts))
    results = store(
        segments.select(
            group_key.alias("group"),
            (num_salts > 1).alias("salted"),
            "digest",
            "start",
            "data",
        )
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(
            partial(_repeats_in_segments, length=length),
            "digest binary, start long, end long, data binary",
        ),
        "sorted-segments",
    )
    duplicate_text_spans = distinct_texts.where("copies > 1").selectExpr(
        "digest", "0 AS start", "size AS end"
    )
    spans = results.where("data IS NULL").drop("data").unionByName(duplicate_text_spans)

    next_texts = results.where("data IS NOT NULL").select(
        F.col("digest").alias("parent"),
        F.col("start").alias("shift"),
        digest(F.col("data")).alias("digest"),
        "data",
    )
    if next_texts.isEmpty():
        return spans
    inner_spans = _repeated_spans(
        next_texts.select("digest", "data"), length, anchor_sizes[1:], max_segments
    )
    remapped = next_texts.join(
        store(merge_spans(inner_spans, ["digest"]), "inner-spans"), "digest"
    ).select("parent", "shift", F.inline("spans"))
    return spans.unionByName(
        remapped.selectExpr(
            "parent AS digest", "shift + start AS start", "shift + end AS end"
        )
    )


def _shared_segments(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Return the bytes of each run whose anchor occurs more than once, with that anchor's `segments` count."""
    shared_anchors = store(
        runs.groupBy("anchor")
        .agg(F.sum("occurrences").alias("total"), F.count("*").alias("segments"))
        .where("total > 1"),
        "shared-anchors",
    )
    candidate_runs = (
        runs.join(shared_anchors, "anchor")
        .groupBy("digest")
        .agg(
            F.collect_list(F.struct("anchor", "segments", "start", "windows")).alias(
                "runs"
            )
        )
    )
    expr = f"struct(run.anchor, run.segments, run.start, substring(whole, run.start + 1, run.windows + {length - 1}))"
    # Bind the text to a lambda variable so that it is read once rather than once per run.
    segments = F.expr(
        f"transform(array(data), whole -> transform(runs, run -> {expr}))[0]"
    )
    return (
        texts.dropDuplicates(["digest"])
        .join(candidate_runs, "digest")
        .select(
            "digest", F.inline(segments).alias("anchor", "segments", "start", "data")
        )
    )


def _anchor_runs(
    hasher: SpanHasher, length: int, anchor_size: int, block: pa.Array
) -> pa.Array:
    """Return each text's runs of windows that share an anchor, with the number of anchor occurrences per run.

    Every text must be at least `length` bytes long.
    """
    texts = texts_to_bytes(block)
    window_count = len(texts.values) - length + 1
    chunks = [
        _anchor_changes(
            hasher,
            texts.values[offset : offset + BLOCK_BYTES + length - 1],
            length,
            anchor_size,
            offset,
        )
        for offset in range(0, window_count, BLOCK_BYTES)
    ]
    changes, positions, hashes = map(np.concatenate, zip(*chunks))
    distinct_indices = run_offsets(positions)[:-1]
    changes = changes[distinct_indices]
    hashes = hashes[distinct_indices]

    stops = texts.offsets[1:] - length + 1
    boundaries = np.unique(np.concatenate([changes, texts.offsets[:-1], stops]))
    in_bounds = boundaries[:-1] < stops[texts.rows_at(boundaries[:-1])]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    rows = texts.rows_at(starts)
    anchors = hashes[np.searchsorted(changes, starts, "right") - 1]
    starts = starts - texts.offsets[rows]
    ends = ends - texts.offsets[rows]

    # In periodic text the same anchor recurs every few bytes, so merge its runs up to a bounded size.
    merged_offsets = run_offsets(rows, anchors, starts // length)
    first = merged_offsets[:-1]
    last = merged_offsets[1:] - 1
    counts = {
        "start": starts[first],
        "windows": ends[last] - starts[first],
        "occurrences": np.diff(merged_offsets),
    }
    fields = {name: count.astype(np.int32) for name, count in counts.items()}
    runs = pa.record_batch(
        {"anchor": anchors[first].view(np.int64)} | fields
    ).to_struct_array()
    return to_list_array(runs, np.searchsorted(rows[first], np.arange(len(block) + 1)))


def _anchor_changes(
    hasher: SpanHasher, data: np.ndarray, length: int, anchor_size: int, offset: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the windows where the anchor (leftmost minimum-hash n-gram) changes, with its position and hash."""
    gram_hashes = hasher.rolling(data, anchor_size)
    min_keys = gram_hashes & HIGH_32_MASK | np.arange(len(gram_hashes), dtype=np.uint64)
    covered, width = 1, length - anchor_size + 1
    while covered < width:
        step = min(covered, width - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered += step
    changes = run_offsets(min_keys)[:-1]
    positions = (min_keys[changes] & LOW_32_MASK).astype(np.int64)
    return offset + changes, offset + positions, gram_hashes[positions]


def _repeats_in_segments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans of repeated windows, plus spans with `data` that cover each distinct window of a salted anchor."""

    def count_windows(segments: pa.RecordBatch) -> np.ndarray:
        return byte_lengths(segments["data"]) - length + 1

    for block, _ in iter_group_blocks(
        batches, ["group"], SUFFIXES_PER_BATCH, count_windows
    ):
        raw = texts_to_bytes(block["data"])
        separated = np.insert(
            raw.values, np.repeat(raw.offsets[1:], 2), np.tile(_SEPARATOR, len(block))
        )
        segments = RaggedArray(
            np.pad(separated, (0, length)), sizes_to_offsets(raw.sizes + 2)
        )
        order = sort_suffixes(
            segments.values, segments.offsets[:-1], count_windows(block), length
        )
        mismatches = np.flatnonzero(
            common_prefix_lengths(segments.values, order, length) < length
        )
        bounds = np.concatenate([[0], mismatches + 1, [len(order)]])
        yield _window_runs(
            block,
            segments,
            order[np.repeat(np.diff(bounds) > 1, np.diff(bounds))],
            length,
            False,
        )

        is_salted = block["salted"].to_numpy(zero_copy_only=False)
        if is_salted.any():
            first_windows = np.minimum.reduceat(order, bounds[:-1])
            yield _window_runs(
                block,
                segments,
                first_windows[is_salted[segments.rows_at(first_windows)]],
                length,
                True,
            )


def _window_runs(
    block: pa.RecordBatch,
    segments: RaggedArray,
    windows: np.ndarray,
    length: int,
    include_data: bool,
) -> pa.RecordBatch:
    """Merge consecutive windows in a block's segments into spans relative to their source texts."""
    windows = np.sort(windows)
    runs = run_offsets(windows - np.arange(len(windows)))
    starts = windows[runs[:-1]]
    ends = windows[runs[1:] - 1] + length
    rows = segments.rows_at(starts)
    shift = block["start"].to_numpy()[rows] - segments.offsets[rows]
    data = [
        segments.values[start:end].tobytes() if include_data else None
        for start, end in zip(starts, ends)
    ]
    spans = {
        "digest": block["digest"].take(rows),
        "start": starts + shift,
        "end": ends + shift,
    }
    return pa.record_batch(spans | {"data": pa.array(data, pa.binary())})


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffix positions in the given ranges of `data`, sorted by their first `depth` bytes.

    Uses the Itoh-Tanaka two-stage sort. Only S-type suffixes (smaller than their successors) are compared directly;
    they fill the tails of their first-byte buckets. A single scan of the buckets then induces the position of each
    L-type (larger) suffix from its successor. Each range must be followed by an ascending pair of bytes and at least
    `depth` bytes of data.
    """
    changes = np.flatnonzero(data[:-1] != data[1:])
    is_s_type = np.repeat(
        data[changes] < data[changes + 1], np.diff(changes, prepend=-1)
    )
    # Extend each range to the next S-type suffix, from which its trailing suffixes are induced.
    s_positions = np.flatnonzero(is_s_type)
    suffixes = concat_ranges(
        starts,
        s_positions[np.searchsorted(s_positions, starts + counts - 1)] - starts + 1,
    )
    is_induced = np.zeros(len(data), bool)
    is_induced[suffixes] = ~is_s_type[suffixes]
    bucket_offsets = sizes_to_offsets(np.bincount(data[suffixes], minlength=256))
    order = np.empty(len(suffixes), np.int64)

    s_suffixes = suffixes[is_s_type[suffixes]]
    s_suffixes = s_suffixes[np.argsort(data[s_suffixes], kind="stable")]
    prefixes = sliding_window_view(data, depth)
    for start, stop in pairwise(run_offsets(data[s_suffixes])):
        bucket_suffixes = s_suffixes[start:stop]
        end = bucket_offsets[data.item(bucket_suffixes[0]) + 1]
        sort_keys = prefixes[bucket_suffixes].view(f"V{depth}").ravel()
        order[end - len(bucket_suffixes) : end] = bucket_suffixes[
            np.argsort(sort_keys, kind="stable")
        ]

    bucket_heads = bucket_offsets[:-1].copy()

    def induce(scanned: np.ndarray) -> None:
        predecessors = scanned[is_induced[scanned - 1]] - 1
        sizes = np.bincount(data[predecessors], minlength=256)
        order[concat_ranges(bucket_heads, sizes)] = predecessors[
            np.argsort(data[predecessors], kind="stable")
        ]
        bucket_heads[:] += sizes

    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        while cursor < (head := bucket_heads[byte]):
            induce(order[cursor:head])
            cursor = head
        induce(order[cursor : bucket_offsets[byte + 1]])

    in_range = np.zeros(len(data), bool)
    in_range[concat_ranges(starts, counts)] = True
    return order[in_range[order]]


def common_prefix_lengths(
    data: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each adjacent suffix pair in `order`, capped at `depth`."""
    prefixes = sliding_window_view(data, depth)
    lengths = np.empty(len(order) - 1, np.int64)
    for start in range(0, len(lengths), COMPARISONS_PER_BATCH):
        rows = prefixes[order[start : start + COMPARISONS_PER_BATCH + 1]]
        differs = rows[1:] != rows[:-1]
        mismatch = differs.argmax(axis=1)
        lengths[start : start + len(differs)] = np.where(
            (mismatch > 0) | differs[:, 0], mismatch, depth
        )
    return lengths
