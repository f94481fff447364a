"""Exact Jaccard similarity join over the token sets of passages, using prefix filtering.

With tokens globally ordered by ascending frequency, two similar passages must share a token in their prefixes. The
later their first common token appears in one, the smaller the other must be (Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection"). Each *bucket* is therefore keyed by token and set size. It contains the
*indexed* passages with that many distinct tokens and the *probe* passages that could match them. Text that only shares
boilerplate has its own rarer tokens in its prefix and produces no candidates. Large buckets are verified in tiles, so
no pair is dropped.

In repetitive text, a run can contain many copies of a passage. Only the last unresolved copy is used as a probe, and
the others reuse its match.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busbar.llm.arrays import (
    RaggedArray,
    SpanHasher,
    byte_lengths,
    texts_to_bytes,
    to_list_array,
    sizes_to_offsets,
    chunk_ranges,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)
from busbar.llm.batches import iter_group_blocks
from busbar.llm.scratch import store
from busbar.runtime import discard

TILE_PASSAGES = 2**11
TOKENS_PER_BATCH = 2**15
PROBES_PER_BATCH = 2**8
TOKEN_BYTES = 8

_BUCKET_KEYS = ["token", "size"]
_TILE_KEYS = [*_BUCKET_KEYS, "tile"]
_ENTRY_SCHEMA = "run_id long, token long, size long, room long, doc_id long, first long, count long, seeks boolean"
_PAIR_SCHEMA = (
    "doc_id long, first long, source_id long, source_first long, similarity double"
)
# Loosen the filters so that rounding can admit extra candidates but never drop a true match.
_EPSILON = 1e-9


def pack_tokens(tokens: RaggedArray) -> pa.Array:
    """Pack each row of 64-bit tokens into one binary value, so Spark copies it in bulk rather than per element."""
    buffers = [
        None,
        pa.py_buffer(TOKEN_BYTES * tokens.offsets),
        pa.py_buffer(tokens.values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(tokens.sizes), buffers).cast(
        pa.binary()
    )


def find_earliest_matches(
    runs: DataFrame,
    width: int,
    similarity: float,
    gap: int,
    tile_passages: int = TILE_PASSAGES,
) -> DataFrame:
    """Match each unresolved passage of `width` tokens to the first earlier one that meets the `similarity` threshold.

    A passage is earlier if its document has a smaller id, or if it starts at least `gap` tokens before in the same one.

    `runs` contains `doc_id`, the document's `digest`, its packed `tokens` starting at position `origin`, and `settled`,
    the spans of passage starts that are already resolved. Each result row covers `count` passages starting at `first`
    that match the same `source_id`, with `source_first` and their minimum `similarity`. `tile_passages` does not affect
    the result.
    """
    # The generated ids are nondeterministic, so materialize them to keep them stable.
    runs = store(
        runs.withColumn("run_id", F.monotonically_increasing_id()), "passage-runs"
    )
    entries = store(
        _with_repeated_tokens(runs).mapInArrow(
            partial(_build_prefix_entries, width, similarity), _ENTRY_SCHEMA
        ),
        "prefixes",
    )
    probes = store(_select_probes(entries, gap), "seekers")
    token_slice_expr = f"substring(tokens, {TOKEN_BYTES} * (first - origin) + 1, {TOKEN_BYTES} * (count + {width - 1})) AS tokens"
    members = (
        _select_candidates(entries, probes)
        .join(runs.select("run_id", "origin", "tokens"), "run_id")
        .selectExpr(
            *_BUCKET_KEYS, "seeks", "doc_id", "first", "count", token_slice_expr
        )
    )
    members = store(members, "bucket-members")
    discard(entries, probes)
    tiles = (
        _assign_tiles(members, tile_passages)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )
    duplicates = runs.mapInArrow(
        partial(_group_duplicate_passages, width),
        "doc_id long, first long, copies array<long>",
    )
    return (
        tiles.mapInArrow(partial(_verify_tiles, width, similarity, gap), _PAIR_SCHEMA)
        .groupBy("doc_id", "first")
        .agg(F.expr("min(struct(source_id, source_first, similarity)) AS source"))
        .join(duplicates, ["doc_id", "first"], "left")
        .selectExpr(
            "doc_id", "explode(coalesce(copies, array(first))) AS first", "source.*"
        )
        .where(f"source_id < doc_id OR source_first + {gap} <= first")
        .withColumn(
            "island",
            F.expr(
                "first - row_number() OVER (PARTITION BY doc_id, source_id ORDER BY first)"
            ),
        )
        .groupBy("doc_id", "source_id", "island")
        .agg(
            F.expr("min(first) AS first"),
            F.expr("count(*) AS count"),
            F.expr("min_by(source_first, first) AS source_first"),
            F.expr("min(similarity) AS similarity"),
        )
        .drop("island")
        .join(runs.select("doc_id", "digest").distinct(), "doc_id")
    )


def _with_repeated_tokens(runs: DataFrame) -> DataFrame:
    """Add `repeats`, packing each non-unique token's global frequency (high 32 bits) and first position in the run."""
    counts_schema = "run_id long, position long, token long, count long"
    token_counts = runs.select("run_id", "tokens").mapInArrow(
        _count_tokens, counts_schema
    )
    frequencies = (
        token_counts.groupBy("token")
        .agg(F.sum("count").alias("frequency"))
        .where("frequency > 1")
    )
    # Repartition first: a run's tokens span many partitions, so partial aggregation would yield about one per list.
    repeats = (
        token_counts.join(store(frequencies, "token-frequencies"), "token")
        .selectExpr(
            "run_id",
            f"shiftleft(least(frequency, {2**31 - 1}), 32) + position AS repeat",
        )
        .repartition("run_id")
        .groupBy("run_id")
        .agg(F.collect_list("repeat").alias("repeats"))
    )
    return runs.drop("digest").join(repeats, "run_id")


def _select_probes(entries: DataFrame, gap: int) -> DataFrame:
    """Select each bucket's probes that pass the size filter and follow at least one of its indexed entries."""
    index_bounds = (
        entries.where("NOT seeks")
        .groupBy(*_BUCKET_KEYS)
        .agg(
            F.expr("min(doc_id) AS earliest"),
            F.expr("min(first) AS lowest"),
            F.expr("max(room) AS most_room"),
        )
    )
    return (
        entries.where("seeks")
        .withColumnRenamed("size", "own_size")
        .join(index_bounds, "token")
        .where("size <= room AND own_size <= most_room")
        .where(
            f"earliest < doc_id OR earliest = doc_id AND lowest + {gap} < first + count"
        )
    )


def _select_candidates(entries: DataFrame, probes: DataFrame) -> DataFrame:
    """Union the probes with the indexed entries that are within the size and `doc_id` bounds of their bucket's probes."""
    probe_bounds = probes.groupBy(*_BUCKET_KEYS).agg(
        F.min("own_size").alias("least_size"), F.max("doc_id").alias("latest")
    )
    indexed = (
        entries.where("NOT seeks")
        .join(probe_bounds, _BUCKET_KEYS)
        .where("least_size <= room AND doc_id <= latest")
    )
    return probes.select(entries.columns).union(indexed.select(entries.columns))


def _assign_tiles(members: DataFrame, tile_passages: int) -> DataFrame:
    """Deduplicate indexed entries, hash-partition both sides of each bucket, and assign a `tile` per partition pair."""
    distinct_indexed = (
        members.where("NOT seeks")
        .groupBy(*_BUCKET_KEYS, "seeks", "count", "tokens")
        .agg(F.min(F.struct("doc_id", "first")).alias("place"))
        .select(*_BUCKET_KEYS, "seeks", "count", "tokens", "place.*")
    )
    members = members.where("seeks").unionByName(
        store(distinct_indexed, "distinct-holders")
    )
    partition_counts = members.groupBy(*_BUCKET_KEYS).agg(
        F.expr(f"ceil(sum(if(seeks, count, 0)) / {tile_passages}) AS down"),
        F.expr(f"ceil(sum(if(seeks, 0, count)) / {tile_passages}) AS across"),
    )
    tile_expr = "if(seeks, part * across + other, other * across + part) AS tile"
    return (
        members.join(partition_counts, _BUCKET_KEYS)
        .withColumn(
            "part", F.expr("pmod(xxhash64(doc_id, first), if(seeks, down, across))")
        )
        .withColumn(
            "other", F.expr("explode(sequence(0, if(seeks, across, down) - 1))")
        )
        .selectExpr(*_BUCKET_KEYS, tile_expr, "seeks", "doc_id", "first", "tokens")
    )


def _token_counts(rows: pa.RecordBatch) -> np.ndarray:
    return byte_lengths(rows["tokens"]) // TOKEN_BYTES


def _unpack_tokens(rows: pa.RecordBatch) -> RaggedArray:
    packed = texts_to_bytes(rows["tokens"])
    return RaggedArray(packed.values.view(np.uint64), packed.offsets // TOKEN_BYTES)


def _iter_token_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in chunk_ranges(_token_counts(batch), TOKENS_PER_BATCH):
            yield batch.slice(start, stop - start)


def _first_occurrence_indices(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the index of each hash's first occurrence in the same row."""
    codes = pc.dictionary_encode(
        pa.array(hashes + rows.view(np.uint64))
    ).indices.to_numpy()
    first_indices = np.full(len(codes), len(codes))
    np.minimum.at(first_indices, codes, np.arange(len(codes)))
    return first_indices.take(codes)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each distinct `token` of a run with its first `position` and its `count` in that run."""
    for runs in _iter_token_blocks(batches):
        tokens = _unpack_tokens(runs)
        rows = offsets_to_row_indices(tokens.offsets)
        counts = np.bincount(_first_occurrence_indices(tokens.values, rows))
        first_indices = np.flatnonzero(counts)
        location_columns = {
            "run_id": runs["run_id"].take(rows[first_indices]),
            "position": first_indices - tokens.offsets[rows[first_indices]],
        }
        yield pa.record_batch(
            location_columns
            | {
                "token": tokens.values[first_indices].view(np.int64),
                "count": counts[first_indices],
            }
        )


def _find_representatives(
    passage_hashes: np.ndarray, rows: np.ndarray, is_resolved: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unresolved passages and each one's representative: its last unresolved duplicate in the same run.

    Anything that precedes a passage also precedes its representative, so if the passage has a match, both have the
    same earliest match.
    """
    unresolved_desc = np.flatnonzero(~is_resolved)[::-1]
    return (
        unresolved_desc,
        unresolved_desc[
            _first_occurrence_indices(
                passage_hashes[unresolved_desc], rows[unresolved_desc]
            )
        ],
    )


def _group_duplicate_passages(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each representative that has duplicates, with their positions and its own in `copies`."""
    hasher = SpanHasher()
    for runs in _iter_token_blocks(batches):
        tokens, starts, doc_ids, doc_positions = _passages(runs, width, "origin")
        passage_hashes = hasher.spans(tokens.values, starts, starts + width)
        passages, representatives = _find_representatives(
            passage_hashes, tokens.rows_at(starts), _resolved_mask(runs, tokens)[starts]
        )
        duplicates = np.flatnonzero(np.bincount(representatives)[representatives] > 1)
        duplicates = duplicates[np.argsort(representatives[duplicates])]
        group_offsets = run_offsets(representatives[duplicates])
        group_representatives = representatives[duplicates[group_offsets[:-1]]]
        copies = to_list_array(doc_positions[passages[duplicates]], group_offsets)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[group_representatives],
                "first": doc_positions[group_representatives],
                "copies": copies,
            }
        )


def _build_prefix_entries(
    width: int, similarity: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher()
    for runs in _iter_token_blocks(batches):
        yield from _entries(hasher, width, max(similarity - _EPSILON, _EPSILON), runs)


def _entries(
    hasher: SpanHasher, width: int, similarity: float, runs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield one entry per group of consecutive passages with the same set `size` and non-unique prefix `token`.

    `room` is the maximum set size of a passage they could match.
    """
    tokens, starts, doc_ids, doc_positions = _passages(runs, width, "origin")
    rows = tokens.rows_at(starts)
    frequencies = np.ones(len(tokens.values), np.int64)
    row_starts = np.repeat(
        tokens.offsets[:-1], runs["repeats"].value_lengths().to_numpy()
    )
    repeats = runs["repeats"].flatten().to_numpy()
    frequencies[row_starts + (repeats & 2**32 - 1)] = repeats >> 32
    frequencies = frequencies[
        _first_occurrence_indices(tokens.values, offsets_to_row_indices(tokens.offsets))
    ]
    order = np.argsort(tokens.values)
    order = order[np.argsort(frequencies[order], kind="stable")]
    group_offsets = run_offsets(tokens.values[order])
    index_by_rank = order[group_offsets[:-1]]
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.repeat(np.arange(len(index_by_rank)), np.diff(group_offsets))

    sorted_ranks = np.sort(sliding_window_view(ranks, width)[starts], axis=1)
    is_duplicate = sorted_ranks[:, 1:] == sorted_ranks[:, :-1]
    sizes = width - np.count_nonzero(is_duplicate, axis=1)
    sorted_ranks[:, 1:][is_duplicate] = len(index_by_rank)
    sorted_ranks[sizes < width] = np.sort(sorted_ranks[sizes < width], axis=1)
    prefix_lengths = (sizes * (1 - similarity)).astype(np.int64) + 1
    prefixes = sorted_ranks[:, : max(prefix_lengths.max(), 0)]
    prefix_mask = (np.arange(prefixes.shape[1]) < prefix_lengths[:, None]) & (
        prefixes >= np.count_nonzero(frequencies == 1)
    )
    token_order = np.argsort(prefixes[prefix_mask], kind="stable")
    passages, prefix_positions = (
        indices[token_order] for indices in np.nonzero(prefix_mask)
    )

    # Among identical passages in a run, only the first can be an earliest match.
    passage_hashes = hasher.spans(tokens.values, starts, starts + width)
    is_indexed, is_representative = np.zeros((2, len(starts)), bool)
    is_indexed[_first_occurrence_indices(passage_hashes, rows)] = True
    is_representative[
        _find_representatives(
            passage_hashes, rows, _resolved_mask(runs, tokens)[starts]
        )[1]
    ] = True
    for is_probe, side_mask in ((False, is_indexed), (True, is_representative)):
        side_passages = passages[side_mask[passages]]
        side_positions = prefix_positions[side_mask[passages]]
        rank = prefixes[side_passages, side_positions]
        size = sizes[side_passages]
        entry_offsets = run_offsets(
            rank,
            size,
            starts[side_passages] - np.arange(len(side_passages)),
            rows[side_passages],
        )
        entry_starts = entry_offsets[:-1]
        max_overlap = size[entry_starts] - np.minimum.reduceat(
            side_positions, entry_starts
        )
        yield pa.record_batch(
            {
                "run_id": runs["run_id"].take(rows[side_passages[entry_starts]]),
                "token": tokens.values[index_by_rank[rank[entry_starts]]].view(
                    np.int64
                ),
                "size": size[entry_starts],
                "room": (
                    max_overlap / similarity + max_overlap - size[entry_starts]
                ).astype(np.int64),
                "doc_id": doc_ids[side_passages[entry_starts]],
                "first": doc_positions[side_passages[entry_starts]],
                "count": np.diff(entry_offsets),
                "seeks": np.full(len(entry_starts), is_probe),
            }
        )


def _resolved_mask(runs: pa.RecordBatch, tokens: RaggedArray) -> np.ndarray:
    """Return a mask of the token positions at which an already resolved passage starts."""
    rows, *bounds = _flatten_struct_lists(runs["settled"])
    starts, stops = (
        np.clip(bound - runs["origin"].to_numpy()[rows], 0, tokens.sizes[rows])
        for bound in bounds
    )
    is_resolved = np.zeros(len(tokens.values), bool)
    is_resolved[concat_ranges(tokens.offsets[rows] + starts, stops - starts)] = True
    return is_resolved


def _flatten_struct_lists(lists: pa.Array) -> list[np.ndarray]:
    """Flatten a column of struct lists into an array of row indices followed by one array per field."""
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return [rows, *(field.to_numpy() for field in lists.flatten().flatten())]


def _passages(
    block: pa.RecordBatch, width: int, origin_column: str
) -> tuple[RaggedArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's tokens and each passage's token offset, document id and position in that document."""
    tokens = _unpack_tokens(block)
    counts = tokens.sizes - width + 1
    doc_ids = np.repeat(block["doc_id"].to_numpy(), counts)
    return (
        tokens,
        concat_ranges(tokens.offsets[:-1], counts),
        doc_ids,
        concat_ranges(block[origin_column].to_numpy(), counts),
    )


def _verify_tiles(
    width: int, similarity: float, gap: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with every indexed passage in its tile and yield its earliest match."""
    for block, offsets in iter_group_blocks(
        batches, _TILE_KEYS, TOKENS_PER_BATCH, _token_counts
    ):
        tokens, starts, doc_ids, doc_positions = _passages(block, width, "first")
        is_probe_token = np.repeat(
            block["seeks"].to_numpy(zero_copy_only=False), tokens.sizes
        )
        is_probe = is_probe_token[starts]
        token_sets = _TokenSets(
            RaggedArray(tokens.values, tokens.offsets[offsets]),
            is_probe_token,
            starts,
            width,
        )
        matches = []
        for tile, (start, stop) in enumerate(
            pairwise(np.searchsorted(starts, tokens.offsets[offsets]))
        ):
            probes = start + np.flatnonzero(is_probe[start:stop])
            indexed = start + np.flatnonzero(~is_probe[start:stop])
            if not len(indexed):
                continue
            indexed = indexed[np.lexsort((doc_positions[indexed], doc_ids[indexed]))]
            index_matrix = token_sets.incidence(tile, indexed).T
            for batch_start in range(0, len(probes), PROBES_PER_BATCH):
                probe_batch = probes[batch_start : batch_start + PROBES_PER_BATCH]
                overlap = (
                    token_sets.incidence(tile, probe_batch) @ index_matrix
                ).astype(np.float64)
                jaccard = overlap / (
                    token_sets.sizes[probe_batch, None]
                    + token_sets.sizes[indexed]
                    - overlap
                )
                is_earlier_in_doc = (doc_ids[indexed] == doc_ids[probe_batch, None]) & (
                    doc_positions[indexed] + gap <= doc_positions[probe_batch, None]
                )
                is_match = (jaccard >= similarity) & (
                    is_earlier_in_doc | (doc_ids[indexed] < doc_ids[probe_batch, None])
                )
                hits = np.flatnonzero(is_match.any(axis=1))
                earliest = is_match[hits].argmax(axis=1)
                matches.append(
                    (probe_batch[hits], indexed[earliest], jaccard[hits, earliest])
                )
        if matches:
            matched_probes, sources, jaccard = map(np.concatenate, zip(*matches))
            source_columns = {
                "source_id": doc_ids[sources],
                "source_first": doc_positions[sources],
                "similarity": jaccard,
            }
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[matched_probes],
                    "first": doc_positions[matched_probes],
                }
                | source_columns
            )


class _TokenSets:
    """Token sets of the passages at `starts` in a block of tiles; `sizes` holds their distinct token counts."""

    def __init__(
        self,
        tiles: RaggedArray,
        is_probe_token: np.ndarray,
        starts: np.ndarray,
        width: int,
    ) -> None:
        rows = offsets_to_row_indices(tiles.offsets)
        first_indices = _first_occurrence_indices(tiles.values, rows)
        sorted_windows = np.sort(
            sliding_window_view(first_indices.astype(np.int32), width)[starts], axis=1
        )
        self.sizes = 1 + np.count_nonzero(
            sorted_windows[:, 1:] != sorted_windows[:, :-1], axis=1
        )

        in_probes, in_index = np.zeros((2, len(first_indices)), bool)
        in_probes[first_indices[is_probe_token]] = in_index[
            first_indices[~is_probe_token]
        ] = True
        is_shared = in_probes & in_index
        shared_cumsum = sizes_to_offsets(is_shared)
        # Tokens present on both sides of a tile get column indices from 1; all others map to column 0.
        columns = np.where(
            is_shared, shared_cumsum[1:] - shared_cumsum[tiles.offsets][rows], 0
        )[first_indices]
        self._columns = sliding_window_view(columns, width)
        self._starts = starts
        self._widths = np.diff(shared_cumsum[tiles.offsets])

    def incidence(self, tile: int, passages: np.ndarray) -> np.ndarray:
        """Return the incidence matrix of `passages` over the tokens shared by the tile's probe and index sides."""
        matrix = np.zeros((len(passages), self._widths[tile] + 1), np.float32)
        matrix[
            np.arange(len(passages))[:, None], self._columns[self._starts[passages]]
        ] = 1
        return matrix[:, 1:]
