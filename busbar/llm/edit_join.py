"""Edit-distance self-join of distinct strings, using segment-based blocking.

If a string is split into `max_edits + 1` segments, any string within that distance contains one of the segments
unchanged and near its original position (Li, Deng, Wang and Feng, "Pass-Join"). Each string is therefore indexed by
its segments and length, and probes the indexes for equal and shorter lengths with a few of its substrings. Strings
that share a *bucket* are candidate pairs. Only keys are shuffled until a string is known to have a candidate.

Strings generated from the same template share their fixed segments, which causes skew. Oversized buckets are re-split
at points that spread the varying characters evenly across segments. Buckets that remain oversized are partitioned and
verified in tiles, one per pair of partitions, so no candidate pair is missed.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busbar.llm.arrays import (
    RaggedArray,
    SpanHasher,
    byte_lengths,
    texts_to_code_points,
    to_list_array,
    lists_to_ragged,
    mix64,
    chunk_ranges,
    concat_ranges,
    offsets_to_row_indices,
)
from busbar.llm.batches import iter_group_blocks, map_texts
from busbar.llm.components import EDGE_SCHEMA, spanning_edges
from busbar.llm.edit_distance import MAX_BAND_EDITS, within_edit_distance
from busbar.llm.scratch import store

BUCKET_BYTES = 2**22
# Fixed overhead added to each line's size, so that a bucket's byte limit also bounds its number of pairs.
LINE_BYTES = 2**10
BYTES_PER_BATCH = 2**21
PAIRS_PER_BATCH = 2**18
TEMPLATE_SAMPLE_SIZE = 64

_BUCKET_KEYS_SCHEMA = "segments array<long>, probes array<long>"


def bucket_keys(line: Column, max_edits: int) -> Column:
    """Return a struct of the index keys (`segments`) and probe keys (`probes`) for a non-empty line."""
    if not 0 <= max_edits <= MAX_BAND_EDITS:
        raise ValueError(f"The edits allowed must be from 0 to {MAX_BAND_EDITS}.")
    return map_texts(
        partial(_even_split_keys, SpanHasher(), max_edits), _BUCKET_KEYS_SCHEMA, line
    )


def find_edit_distance_edges(
    keyed_lines: DataFrame,
    texts: DataFrame,
    max_edits: int,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return edges (`a`, `b`) between line ids with the same connected components as all pairs within `max_edits`.

    `keyed_lines` is a materialized table of distinct lines with columns `line_id`, `digest` and `keys` (from
    `bucket_keys`). `texts` maps each `digest` to its `line` and may contain duplicates. Distance is measured in code
    points. `bucket_bytes` limits how much text a task compares at once and does not affect the result.
    """
    candidates = _candidate_buckets(keyed_lines)
    candidate_digests = keyed_lines.join(candidates, "line_id", "left_semi").select(
        "line_id", "digest"
    )
    lines = (
        texts.select("digest", "line")
        .dropDuplicates(["digest"])
        .join(candidate_digests, "digest")
        .drop("digest")
    )
    members = _with_partition_counts(candidates.join(lines, "line_id"), bucket_bytes)
    skewed_members = members.where("parts > 1")
    if not skewed_members.isEmpty():
        keys = map_texts(
            partial(_resplit_keys, SpanHasher()),
            _BUCKET_KEYS_SCHEMA,
            F.col("line"),
            F.col("bucket"),
            F.col("cuts"),
        )
        rekeyed_lines = skewed_members.join(
            _sample_split_points(skewed_members, max_edits), "bucket"
        ).select("line_id", keys.alias("keys"))
        lines = skewed_members.select("line_id", "line").dropDuplicates(["line_id"])
        resplit_members = _with_partition_counts(
            _candidate_buckets(store(rekeyed_lines, "recut-lines")).join(
                lines, "line_id"
            ),
            bucket_bytes,
        )
        members = members.where("parts = 1").unionByName(resplit_members)

    tiles = members.selectExpr(
        "*",
        "pmod(xxhash64(line_id), parts) AS part",
        "explode(sequence(0, parts - 1)) AS other",
    ).selectExpr(
        "bucket",
        "least(part, other) * parts + greatest(part, other) AS tile",
        "indexed",
        "line_id",
        "line",
    )
    sorted_tiles = tiles.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", F.desc("indexed")
    )
    return sorted_tiles.mapInArrow(
        partial(_verify_tiles, max_edits=max_edits), EDGE_SCHEMA
    )


def _candidate_buckets(keyed_lines: DataFrame) -> DataFrame:
    """Return the `line_id`s in each `bucket` that contains an `indexed` line and at least one other line."""

    def explode_keys(key_type: str) -> DataFrame:
        return keyed_lines.selectExpr(
            f"explode(keys.{key_type}) AS bucket",
            "line_id",
            f"{key_type == 'segments'} AS indexed",
        )

    singleton_id = F.expr("if(count(*) = 1, min(line_id), null) AS sole")
    segment_index = store(
        explode_keys("segments").groupBy("bucket").agg(singleton_id), "segment-index"
    )
    # A bucket's only indexed line is a candidate only if another line probes it, so emit it from the probe's row.
    candidates = (
        explode_keys("segments")
        .union(explode_keys("probes"))
        .join(segment_index, "bucket")
        .where("sole IS NULL OR sole != line_id")
        .selectExpr(
            "bucket",
            "inline(array(struct(line_id, indexed), struct(sole AS line_id, true AS indexed)))",
        )
        .where("line_id IS NOT NULL")
        .groupBy("bucket", "line_id")
        .agg(F.max("indexed").alias("indexed"))
    )
    return store(candidates, "line-candidates")


def _with_partition_counts(members: DataFrame, bucket_bytes: int) -> DataFrame:
    """Add each bucket's partition count (`parts`) and, for oversized buckets, its indexed line count (`size`)."""
    members = store(members, "candidate-lines")
    bucket_sizes = members.groupBy("bucket").agg(
        F.count_if("indexed").alias("size"),
        F.expr(
            f"least(count(*), ceil(sum(octet_length(line) + {LINE_BYTES}) / {bucket_bytes})) AS parts"
        ),
    )
    return members.join(
        store(bucket_sizes.where("parts > 1"), "crowded-buckets"), "bucket", "left"
    ).fillna(1, ["parts"])


def _sample_split_points(skewed_members: DataFrame, max_edits: int) -> DataFrame:
    """Sample each bucket to choose split points (`cuts`) that balance character diversity across segments.

    The choice of split points does not affect which lines match.
    """

    def compute_split_points(sample: pa.Array) -> list[int]:
        columns = np.sort(
            texts_to_code_points(sample).values.reshape(len(sample), -1), axis=0
        )
        cumulative_diversity = np.cumsum(
            np.log(1.001 + np.count_nonzero(columns[1:] != columns[:-1], axis=0))
        )
        thresholds = (
            cumulative_diversity[-1] * np.arange(1, max_edits + 1) / (max_edits + 1)
        )
        return [
            0,
            *np.searchsorted(cumulative_diversity, thresholds, "right").tolist(),
            len(cumulative_diversity),
        ]

    @F.arrow_udf("array<long>")
    def split_points_udf(samples: pa.Array) -> pa.Array:
        return pa.array(
            [compute_split_points(sample.values) for sample in samples],
            pa.list_(pa.int64()),
        )

    sample_slot = F.expr(
        f"pmod(xxhash64(line_id), least({TEMPLATE_SAMPLE_SIZE}, ceil(size / parts)))"
    )
    sample = (
        skewed_members.where("indexed")
        .groupBy("bucket", sample_slot)
        .agg(F.min_by("line", F.hash("line")).alias("line"))
    )
    return store(
        sample.groupBy("bucket").agg(
            split_points_udf(F.collect_list("line")).alias("cuts")
        ),
        "template-cuts",
    )


def _even_split_keys(hasher: SpanHasher, max_edits: int, texts: pa.Array) -> pa.Array:
    """Compute each line's keys in the indexes for equal and shorter lengths, using evenly sized segments."""
    lines = texts_to_code_points(texts)
    lengths = lines.sizes[:, None] - np.arange(max_edits + 1)
    return _build_bucket_keys(
        hasher,
        lines,
        lengths,
        lengths[:, :, None] * np.arange(max_edits + 2) // (max_edits + 1),
    )


def _resplit_keys(
    hasher: SpanHasher, texts: pa.Array, buckets: pa.Array, cuts: pa.Array
) -> pa.Array:
    """Compute each line's keys in the index that replaces its oversized bucket."""
    split_points = lists_to_ragged(cuts, np.int64).values.reshape(len(texts), 1, -1)
    return _build_bucket_keys(
        hasher, texts_to_code_points(texts), buckets.to_numpy()[:, None], split_points
    )


def _build_bucket_keys(
    hasher: SpanHasher, lines: RaggedArray, index_ids: np.ndarray, cuts: np.ndarray
) -> pa.Array:
    """Build segment and probe keys from each line's `index_ids` and the split points (`cuts`) of those indexes."""
    max_edits = cuts.shape[2] - 2
    sizes = lines.sizes[:, None, None]
    segment, shift = np.mgrid[: max_edits + 1, -max_edits : max_edits + 1].reshape(
        2, -1
    )
    length_diff = sizes - cuts[:, :, -1:]
    starts = cuts[:, :, segment] + shift
    ends = cuts[:, :, segment + 1] + shift
    # Every match has an unchanged segment with no more edits than segments on each side, which bounds its shift.
    is_valid_shift = (abs(shift) <= segment) & (
        abs(length_diff - shift) <= max_edits - segment
    )
    in_bounds = (starts >= 0) & (starts <= ends) & (ends <= sizes)
    row, index, substring = selected = np.nonzero(is_valid_shift & in_bounds)

    hashes = hasher.spans(
        lines.values,
        lines.offsets[row] + starts[selected],
        lines.offsets[row] + ends[selected],
    )
    buckets = mix64(
        hashes
        + mix64(
            (index_ids[row, index] * (max_edits + 1) + segment[substring]).view(
                np.uint64
            )
        )
    )
    is_segment_key = ((length_diff == 0) & (shift == 0))[selected]
    rows = np.arange(len(lines.offsets))
    key_arrays = [
        to_list_array(buckets[mask].view(np.int64), np.searchsorted(row[mask], rows))
        for mask in (is_segment_key, ~is_segment_key)
    ]
    return pa.StructArray.from_arrays(key_arrays, ["segments", "probes"])


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    def get_line_sizes(batch: pa.RecordBatch) -> np.ndarray:
        return byte_lengths(batch["line"])

    for block, offsets in iter_group_blocks(
        batches, ("bucket", "tile"), BYTES_PER_BATCH, get_line_sizes
    ):
        yield spanning_edges(
            block["line_id"].to_numpy(), _find_similar_pairs(block, offsets, max_edits)
        )


def _find_similar_pairs(
    block: pa.RecordBatch, offsets: np.ndarray, max_edits: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield matches between each indexed line and the later lines in its tile. Indexed lines must be sorted first."""
    lines = texts_to_code_points(block["line"])
    sketches = _bigram_parities(lines)
    indexed_rows = np.flatnonzero(block["indexed"].to_numpy(zero_copy_only=False))
    pair_counts = (
        offsets[offsets_to_row_indices(offsets)[indexed_rows] + 1] - indexed_rows - 1
    )
    for start, stop in chunk_ranges(pair_counts, PAIRS_PER_BATCH):
        left = np.repeat(indexed_rows[start:stop], pair_counts[start:stop])
        right = concat_ranges(indexed_rows[start:stop] + 1, pair_counts[start:stop])
        # An edit removes at most two bigrams and adds at most two, so it flips at most four sketch bits.
        is_candidate = (
            np.bitwise_count(sketches[left] ^ sketches[right]) <= 4 * max_edits
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = within_edit_distance(lines, left, right, max_edits)
        yield left[is_match], right[is_match]


def _bigram_parities(lines: RaggedArray) -> np.ndarray:
    """Return a 64-bit sketch per line, where a bit is set if an odd number of character bigrams hash to it."""
    code_points = lines.values.astype(np.uint64)
    bits = np.uint64(1) << (mix64(code_points << 32 | np.roll(code_points, -1)) >> 58)
    bits[lines.offsets[1:] - 1] = 0
    return np.bitwise_xor.reduceat(bits, lines.offsets[:-1])
