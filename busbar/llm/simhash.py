"""Near-duplicate document detection using SimHash and a self-join of binary tries.

Fingerprints are deduplicated, then partitioned into cells (buckets) keyed on a subset of their bits, so that any two
within the maximum Hamming distance share a cell. Each cell is treated as a trie and self-joined.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busbar.llm.arrays import sizes_to_offsets
from busbar.llm.batches import iter_group_blocks, map_texts
from busbar.llm.components import EDGE_SCHEMA, connected_components, spanning_edges
from busbar.llm.documents import digest, document_text, with_lookup
from busbar.llm.scratch import store

BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TRIE_SIZE = 20_000
NODE_PAIRS_PER_BATCH = 2**14


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a long. A bit is set if more than half of the XXH64 shingle hashes set it.

    Words are split on ASCII whitespace, A-Z are lowercased, and repeated shingles count every time. A text with fewer
    than `shingle_words` words is a single shingle, and a text with no words has fingerprint zero.
    """

    def hash_text(data: bytes) -> int:
        words = data.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    def hash_block(texts: pa.Array) -> pa.Array:
        return pa.array(map(hash_text, texts.to_pylist()), pa.int64())

    return map_texts(hash_block, "long", text.cast("binary"))


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    trie_size: int = TRIE_SIZE,
) -> DataFrame:
    """Add each document's `fingerprint` and `component_id`, the smallest `doc_id` in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, including those of texts with no
    words. Null ids are ignored when choosing `component_id`, so it is null only if every id in the component is null.
    Rows that share an id are matched on text only. `trie_size` limits the number of fingerprints per trie and does
    not affect the result.
    """
    members = _assign_components(documents, shingle_words, max_distance, trie_size)
    component_ids = store(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id")),
        "component-ids",
    )
    lookup = members.join(component_ids, "root").select(
        "digest", "fingerprint", "component_id"
    )
    return with_lookup(documents, lookup, digest=digest(document_text()))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    trie_size: int = TRIE_SIZE,
) -> DataFrame:
    """Return exactly one unchanged row per `find_near_duplicates` component, keeping the row with the smallest id.

    Null ids sort last. Ties between rows with the same id are broken by a content hash.
    """
    members = _assign_components(documents, shingle_words, max_distance, trie_size)
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "digest")
    canonical_digests = members.groupBy("root").agg(
        F.min_by("digest", sort_key).alias("digest")
    )
    keyed_df = documents.select(
        digest(document_text()).alias("digest"), F.struct("*").alias("row")
    )
    # Spark also applies the row number limit before the shuffle, so heavily duplicated texts do not cause skew.
    window = Window.partitionBy("digest").orderBy(
        F.asc_nulls_last("row.doc_id"), F.expr("xxhash64(string(row))")
    )
    deduplicated_df = keyed_df.withColumn("copy", F.row_number().over(window)).where(
        "copy = 1"
    )
    return deduplicated_df.join(canonical_digests, "digest", "left_semi").select(
        "row.*"
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, trie_size: int
) -> DataFrame:
    """Return each distinct text's `digest`, smallest `doc_id`, `fingerprint` and component `root` fingerprint."""
    text = document_text()
    texts = store(
        documents.select(
            "doc_id",
            digest(text).alias("digest"),
            simhash(text, shingle_words).alias("fingerprint"),
        )
        .groupBy("digest", "fingerprint")
        .agg(F.min("doc_id").alias("doc_id")),
        "fingerprints",
    )
    roots = connected_components(
        find_hamming_edges(texts, max_distance, trie_size)
    ).toDF("fingerprint", "root")
    return texts.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def find_hamming_edges(
    df: DataFrame, max_distance: int = MAX_DISTANCE, trie_size: int = TRIE_SIZE
) -> DataFrame:
    """Return `fingerprint` edges (`a`, `b`) with the same connected components as all pairs within `max_distance`."""
    if not 0 <= max_distance < BITS or trie_size < 2**max_distance:
        raise ValueError(
            f"The distance must be from 0 to {BITS - 1}, and a trie must hold 2 ** distance values."
        )
    cells = _partition_into_cells(
        df.select("fingerprint").distinct(), max_distance, trie_size
    )
    tries = cells.repartition("mask", "cell").sortWithinPartitions(
        "mask", "cell", "fingerprint"
    )
    return tries.mapInArrow(
        partial(_join_tries, max_distance=max_distance), EDGE_SCHEMA
    )


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int, trie_size: int
) -> DataFrame:
    """Partition fingerprints into cells of at most `trie_size` values that match on the bits in `mask`.

    If the unmasked bits are split into `max_distance + 1` bands, two fingerprints within `max_distance` must match on
    at least one band. An oversized cell can therefore be split by extending its mask with each band, without losing
    any matching pair.
    """
    completed, pending, masks = (
        [],
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
    )
    while masks:
        child_masks = F.create_map(
            *(
                F.lit(x)
                for mask in masks
                for x in (mask, _expand_mask(mask, max_distance + 1))
            )
        )
        cells = pending.select(
            "fingerprint", F.explode(child_masks[F.col("mask")]).alias("mask")
        )
        cells = store(cells.withColumn("cell", F.expr("fingerprint & mask")), "cells")
        oversized = store(
            cells.groupBy("mask", "cell").count().where(F.col("count") > trie_size),
            "overfull-cells",
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        completed.append(cells.join(oversized, ["mask", "cell"], "left_anti"))
        pending = cells.join(oversized, ["mask", "cell"], "left_semi")
    return reduce(DataFrame.unionByName, completed)


def _expand_mask(mask: int, num_bands: int) -> list[int]:
    """Split the unmasked bits into `num_bands` bands and return `mask` extended with each one, as signed longs."""
    unmasked_bits = [
        -(1 << bit) if bit == BITS - 1 else 1 << bit
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    return [mask + sum(unmasked_bits[band::num_bands]) for band in range(num_bands)]


def _join_tries(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for block, offsets in iter_group_blocks(batches, ("mask", "cell"), TRIE_SIZE):
        fingerprints = block["fingerprint"].to_numpy()
        # Flip the sign bit to convert Spark's signed sort order to the unsigned order of the trie's leaves.
        leaves = fingerprints.view(np.uint64) ^ np.uint64(1 << BITS - 1)
        yield spanning_edges(
            fingerprints, trie_self_join(leaves, offsets, max_distance)
        )


def trie_self_join(
    leaves: np.ndarray, offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the indices of leaf pairs in the same trie whose Hamming distance is at most `max_distance`.

    Each trie is a sorted run of distinct `leaves` between consecutive offsets, and a node is the range of leaves that
    share a prefix. Node pairs are traversed one bit at a time and pruned once their prefixes differ in more than
    `max_distance` bits. When both nodes are single leaves, all remaining bits are compared at once.
    """
    bit_prefix_sums = [sizes_to_offsets(leaves >> bit & 1) for bit in range(BITS)]
    low, high = offsets[:-1], offsets[1:]
    stack = [(BITS - 1, np.stack([low, high, low, high, np.zeros_like(low)]))]
    while stack:
        bit, (a_low, a_high, b_low, b_high, distances) = stack.pop()
        ones = bit_prefix_sums[bit]
        a_split = a_high - (ones[a_high] - ones[a_low])
        b_split = b_high - (ones[b_high] - ones[b_low])
        children = np.hstack(
            [
                (a_low, a_split, b_low, b_split, distances),
                (a_split, a_high, b_split, b_high, distances),
                (a_low, a_split, b_split, b_high, distances + 1),
                (a_split, a_high, b_low, b_split, distances + 1),
            ]
        )
        a_low, a_high, b_low, b_high, distances = children
        is_candidate = (
            (a_low < a_high)
            & (b_low < b_high)
            & (a_low <= b_low)
            & (distances <= max_distance)
        )
        is_leaf_pair = (a_high - a_low == 1) & (b_high - b_low == 1)
        left = a_low[is_candidate & is_leaf_pair]
        right = b_low[is_candidate & is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(leaves[left] ^ leaves[right]) <= max_distance
        )
        yield left[is_match], right[is_match]
        children = children[:, is_candidate & ~is_leaf_pair]
        for start in range(0, children.shape[1], NODE_PAIRS_PER_BATCH):
            stack.append((bit - 1, children[:, start : start + NODE_PAIRS_PER_BATCH]))
