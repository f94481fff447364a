"""Find and remove near-duplicate passages, both across and within documents.

A token is a word shingle, and a *passage* is any token sequence of the minimum length. For a given hash function, each
node in the Cartesian tree of a document's token hashes defines a *compact window*: all passages that lie within the
node's subtree and contain its token have that token as their MinHash (Peng, Wang and Deng, "Near-duplicate sequence
search at scale for large language model memorization evaluation"). An interval join across the hash functions of an LSH
band produces *signature runs*, consecutive passages that agree on all of the band's MinHashes. Spark groups these runs
by signature and verifies each against the earliest document in its group, so any group costs one check per member.

A passage that fails this check may still match a later member, in which case the two must share content that the
earliest member lacks. A second pass therefore regroups members by the tokens and passages absent from the earliest one.

These two passes resolve only the easy cases. The remaining passages, along with all others that share their signatures,
go through the exact join in `passage_join`, so no match among the MinHash candidates is missed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from busbar.llm.arrays import (
    GOLDEN_RATIO,
    HIGH_32_MASK,
    LOW_32_MASK,
    RaggedArray,
    SpanHasher,
    texts_to_bytes,
    find_words,
    to_list_array,
    mix64,
    sizes_to_offsets,
    chunk_ranges,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)
from busbar.llm.batches import map_texts, iter_text_blocks
from busbar.llm.documents import digest, document_text, with_struct_fields, with_lookup
from busbar.llm.passage_join import (
    TILE_PASSAGES,
    TOKEN_BYTES,
    find_earliest_matches,
    pack_tokens,
)
from busbar.llm.scratch import store
from busbar.llm.spans import (
    SPANS_TYPE,
    merge_spans,
    array_or_empty,
    span_array,
    remove_spans,
)
from busbar.runtime import discard, with_defaults

HASHES_PER_BATCH = 2**19
PASSAGES_PER_BATCH = 2**14
PASSAGES_PER_CANDIDATE = 256

_SIGNATURE_RUNS_TYPE = (
    "array<struct<signature: long, first: int, count: int, centre: int>>"
)
_EXCERPT_COLUMNS = ("excerpt", "source_excerpt")
_SOURCE_RUN_COLUMNS = ("source_id", "source_first", "source_stop")
# Each verification row is either a match or a signature run for the next pass; the other kind's columns are null.
_MATCH_FIELDS = {
    "source_id": pa.int64(),
    "source_first": pa.int64(),
    "similarity": pa.float64(),
    "digest": pa.binary(),
}
_DIFFERENCE_FIELDS = {
    "signature": pa.int64(),
    "centre": pa.int64(),
    "unmatched": pa.bool_(),
}
_VERIFICATION_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "first": pa.int64(), "count": pa.int64()}
    | _MATCH_FIELDS
    | _DIFFERENCE_FIELDS
)


@dataclass(frozen=True)
class PassageRule:
    """Passages of `min_words` words match if the Jaccard similarity of their shingle sets is at least `similarity`.

    Two passages with similarity s become a candidate pair with probability 1 - (1 - s ** band_hashes) ** bands, which
    is 0.95 at the default threshold. For a longer duplicate, this probability applies at each position.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 3
    band_hashes: int = 2

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shingle_words <= self.min_words
            or min(self.bands, self.band_hashes) < 1
        ):
            raise ValueError(
                "A passage must hold a shingle, and there must be a band with a hash function."
            )

    @property
    def tokens(self) -> int:
        """The number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1


def find_repeated_passages(
    documents: DataFrame,
    rule: PassageRule = PassageRule(),
    tile_passages: int = TILE_PASSAGES,
) -> DataFrame:
    """Return runs of passages that match earlier passages, as zero-based word positions.

    A passage is earlier if its document has a smaller id, or if it ends before the other starts in the same document.

    The columns are `doc_id`, `start`, `end` (exclusive), `source_id`, `source_start`, the minimum `similarity` in the
    run, and the `digest` of the document's text. Runs may overlap. Words are sequences of letters, digits and non-ASCII
    characters, with A-Z lower-cased. Every match is verified. A passage is found if it shares a signature with any
    earlier one that it matches, which always holds for exact duplicates. `tile_passages` limits how many passages a
    task compares at once and does not affect the result.

    Null and short texts have no passages, and rows with a null id are ignored. Duplicate rows count as one document.
    If an id has several different texts, only the one with the smallest digest is examined.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), document_text().alias("text")
    ).where("doc_id IS NOT NULL")
    # Most joins have one small side. When it fits in a task, a shuffled hash join avoids sorting the large side.
    partition_size = texts.sparkSession.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m"
    )
    with with_defaults(
        texts.sparkSession,
        {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": partition_size},
    ):
        return _find_matches(texts, rule, tile_passages)


def remove_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove the passages found by `find_repeated_passages`, keeping the earliest occurrence of each.

    Adds `n_words`; the removed ranges as `word_spans` (word offsets) and `spans` (byte offsets); `kept_text`, empty for
    a null text; `source_ids`, the documents that the removed ranges duplicate, which may include this one; and
    `is_source`, true if a later document duplicates a passage from this one.
    """
    matches = store(find_repeated_passages(documents, rule), "passage-matches")
    sources = matches.groupBy("doc_id", "digest").agg(
        F.sort_array(F.collect_set("source_id")).alias("source_ids")
    )
    removals = (
        merge_spans(matches, ["doc_id"])
        .join(sources, "doc_id")
        .selectExpr("doc_id", "struct(digest, spans, source_ids) AS word_spans")
    )
    source_flags = matches.where("source_id < doc_id").selectExpr(
        "source_id AS doc_id", "true AS is_source"
    )
    annotations = removals.join(source_flags.distinct(), "doc_id", "full")

    version_removals = F.when(
        F.col("word_spans.digest") == digest(document_text()), F.col("word_spans")
    )
    annotated = with_lookup(
        documents, annotations, doc_id=F.col("doc_id").cast("long")
    ).withColumns(
        {
            "word_spans": array_or_empty(version_removals["spans"]),
            "source_ids": array_or_empty(version_removals["source_ids"]),
            "is_source": F.isnotnull("is_source"),
        }
    )
    word_locations = map_texts(
        _locate_words,
        f"n_words long, spans {SPANS_TYPE}",
        document_text(),
        F.col("word_spans"),
    )
    return with_struct_fields(
        annotated, word_locations, ["n_words", "spans"]
    ).withColumn(
        "kept_text", remove_spans(document_text(), F.col("spans")).cast("string")
    )


def _find_matches(texts: DataFrame, rule: PassageRule, tile_passages: int) -> DataFrame:
    signature_runs = map_texts(
        partial(_signature_runs, SpanHasher(), rule),
        _SIGNATURE_RUNS_TYPE,
        F.col("text"),
    )
    index = store(
        texts.select("doc_id", signature_runs.alias("all")).select(
            "doc_id", F.inline("all")
        ),
        "stretches",
    )
    # A run that contains two non-overlapping passages can match itself, so count it twice.
    shared_runs = _filter_shared_signatures(
        index, f"sum(if(count > {rule.min_words}, 2, 1)) > 1"
    )
    discard(index)
    members = _with_source_run(shared_runs).withColumn("unmatched", F.lit(True))
    min_hash_results = _verify_members(texts, members, rule, with_differences=True)
    differences = min_hash_results.where("signature IS NOT NULL").drop(*_MATCH_FIELDS)
    regrouped = _filter_shared_signatures(
        differences, "min(doc_id) < max(if(unmatched, doc_id, null))"
    )
    difference_results = _verify_members(texts, _with_source_run(regrouped), rule)
    initial_matches = (
        min_hash_results.unionByName(difference_results)
        .where("source_id IS NOT NULL")
        .drop(*_DIFFERENCE_FIELDS)
    )
    initial_matches = store(initial_matches, "easy-matches")
    discard(min_hash_results, regrouped, difference_results)
    runs = _unresolved_runs(texts, shared_runs, members, initial_matches, rule)
    remaining_matches = find_earliest_matches(
        runs, rule.tokens, rule.similarity, rule.min_words, tile_passages
    )
    return initial_matches.unionByName(remaining_matches).selectExpr(
        "doc_id",
        "first AS start",
        f"first + count + {rule.min_words - 1} AS end",
        "source_id",
        "source_first AS source_start",
        "similarity",
        "digest",
    )


def _verify_members(
    texts: DataFrame,
    members: DataFrame,
    rule: PassageRule,
    with_differences: bool = False,
) -> DataFrame:
    """Verify each `unmatched` member against the earliest run with the same signature."""
    candidates = store(_candidates(members), "passage-candidates")
    excerpts = store(_extract_excerpts(texts, candidates, rule), "excerpts")
    sources = excerpts.where("shift IS NULL").selectExpr(
        *_SOURCE_RUN_COLUMNS, "excerpt AS source_excerpt"
    )
    pairs = excerpts.where("shift IS NOT NULL").join(sources, list(_SOURCE_RUN_COLUMNS))
    verified = pairs.mapInArrow(
        partial(_verify_candidates, rule, with_differences),
        from_arrow_schema(_VERIFICATION_SCHEMA),
    )
    results = store(verified, "outcomes")
    discard(candidates, excerpts)
    return results


def _filter_shared_signatures(index: DataFrame, having_expr: str) -> DataFrame:
    """Keep runs whose signature group satisfies `having_expr`, adding the group's minimum `doc_id` as `source_id`."""
    shared_signatures = store(
        index.groupBy("signature")
        .agg(F.expr("min(doc_id) AS source_id"), F.expr(having_expr).alias("is_shared"))
        .where("is_shared")
        .drop("is_shared"),
        "shared-signatures",
    )
    shared_runs = store(index.join(shared_signatures, "signature"), "shared-stretches")
    discard(shared_signatures)
    return shared_runs


def _with_source_run(shared_runs: DataFrame) -> DataFrame:
    """Add each signature's earliest run as `source` to the output of `_filter_shared_signatures`."""
    sources = store(
        shared_runs.where("doc_id = source_id")
        .groupBy("signature")
        .agg(F.min(F.struct("first", "count", "centre")).alias("source")),
        "source-stretches",
    )
    return shared_runs.join(sources, "signature")


def _candidates(members: DataFrame) -> DataFrame:
    """Return the passage runs to compare with their signature's earliest run; `shift` aligns their centres."""
    return (
        members.where("unmatched")
        .where("doc_id > source_id OR first > source.first")
        .groupBy(
            "doc_id",
            "source_id",
            F.expr("source.first + source.centre - first - centre AS shift"),
            F.expr(f"first div {PASSAGES_PER_CANDIDATE} AS region"),
        )
        .agg(
            F.expr("min(first) AS first"),
            F.expr("max(first + count) AS stop"),
            F.expr("min(source.first) AS source_first"),
            F.expr("max(source.first + source.count) AS source_stop"),
        )
        .drop("region")
    )


def _extract_excerpts(
    texts: DataFrame, candidates: DataFrame, rule: PassageRule
) -> DataFrame:
    """Extract the text `excerpt` for each candidate and each distinct source run. Source rows have a null `shift`."""
    sources = (
        candidates.select(*_SOURCE_RUN_COLUMNS)
        .distinct()
        .selectExpr(
            "*", "source_id AS doc_id", "source_first AS first", "source_stop AS stop"
        )
    )
    request = F.struct(
        "first",
        (F.col("stop") + rule.min_words - 2).alias("last"),
        "shift",
        *_SOURCE_RUN_COLUMNS,
    )
    requests = (
        candidates.unionByName(sources, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.collect_list(request).alias("request"))
    )
    return (
        _select_versions(texts.join(requests, "doc_id", "left_semi"))
        .join(requests, "doc_id")
        .withColumn(
            "excerpt",
            map_texts(
                _extract_word_ranges,
                "array<binary>",
                F.col("version.text"),
                F.col("request"),
            ),
        )
        .select(
            "doc_id", "version.digest", F.inline(F.arrays_zip("request", "excerpt"))
        )
        .where("excerpt IS NOT NULL")
        .select("doc_id", "digest", "request.*", "excerpt")
    )


def _select_versions(texts: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the smallest `digest` and its `text` in a `version` struct."""
    version = F.struct(digest(F.col("text")).alias("digest"), "text").alias("version")
    return (
        texts.select("doc_id", version)
        .groupBy("doc_id")
        .agg(F.min("version").alias("version"))
    )


def _unresolved_runs(
    texts: DataFrame,
    shared_runs: DataFrame,
    members: DataFrame,
    matches: DataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Return the tokens of all runs whose signature still has an unmatched passage."""
    region_keys = ["doc_id", "region"]
    resolved = store(
        merge_spans(_split_by_region(matches), region_keys).withColumnRenamed(
            "spans", "settled"
        ),
        "settled-passages",
    )
    unmatched = (
        _split_by_region(
            members.where(
                f"doc_id > source_id OR first + count > source.first + {rule.min_words}"
            )
        )
        .join(resolved, region_keys, "left")
        .where(
            "settled IS NULL OR NOT exists(settled, span -> span.start <= start AND end <= span.end)"
        )
    )
    requests = store(
        merge_spans(
            _split_by_region(
                shared_runs.join(unmatched.select("signature").distinct(), "signature")
            ),
            region_keys,
        )
        .join(resolved, region_keys, "left")
        .select("doc_id", F.inline("spans"), array_or_empty("settled").alias("settled"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end", "settled")).alias("request")),
        "open-runs",
    )
    extract_tokens = partial(_extract_token_ranges, SpanHasher(), rule)
    return (
        _select_versions(texts.join(requests, "doc_id", "left_semi"))
        .join(requests, "doc_id")
        .withColumn(
            "tokens",
            map_texts(
                extract_tokens, "array<binary>", F.col("version.text"), F.col("request")
            ),
        )
        .select("doc_id", "version.digest", F.inline(F.arrays_zip("request", "tokens")))
        .where(F.length("tokens") >= TOKEN_BYTES * rule.tokens)
        .selectExpr(
            "doc_id", "digest", "request.start AS origin", "request.settled", "tokens"
        )
    )


def _split_by_region(runs: DataFrame) -> DataFrame:
    """Split each run of `count` passages from `first` into spans of passage starts, one per fixed-size `region`."""
    size = PASSAGES_PER_CANDIDATE
    region_expr = (
        f"explode(sequence(first div {size}, (first + count - 1) div {size})) AS region"
    )
    return runs.selectExpr("*", region_expr).selectExpr(
        "*",
        f"greatest(first, region * {size}) AS start",
        f"least(first + count, (region + 1) * {size}) AS end",
    )


def _extract_token_ranges(
    hasher: SpanHasher, rule: PassageRule, texts: pa.Array, requests: pa.Array
) -> pa.Array:
    """Extract the packed tokens of the passages from each request's `start` to `end`, clipped to the text's length."""
    tokens = _hash_shingles(hasher, rule, texts)
    offsets = sizes_to_offsets(requests.value_lengths().to_numpy())
    rows = offsets_to_row_indices(offsets)
    starts, ends = (
        requests.flatten().field(name).to_numpy() for name in ("start", "end")
    )
    counts = np.maximum(
        np.minimum(ends + rule.tokens - 1, tokens.sizes[rows]) - starts, 0
    )
    selected_tokens = tokens.values[
        concat_ranges(tokens.offsets[rows] + starts, counts)
    ]
    return to_list_array(
        pack_tokens(RaggedArray(selected_tokens, sizes_to_offsets(counts))), offsets
    )


def _extract_word_ranges(texts: pa.Array, requests: pa.Array) -> pa.Array:
    """Extract the bytes from the `first` through the `last` word of each request, or null if the text is too short."""
    data = texts_to_bytes(texts)
    words = find_words(data)
    offsets = sizes_to_offsets(requests.value_lengths().to_numpy())
    rows = offsets_to_row_indices(offsets)
    first_words, last_words = (
        requests.flatten().field(name).to_numpy() + words.offsets[rows]
        for name in ("first", "last")
    )
    excerpts = [
        (
            data.values[words.starts[first] : words.ends[last]].tobytes()
            if last < limit
            else None
        )
        for first, last, limit in zip(first_words, last_words, words.offsets[rows + 1])
    ]
    return to_list_array(pa.array(excerpts, pa.binary()), offsets)


def _hash_shingles(
    hasher: SpanHasher, rule: PassageRule, texts: pa.Array
) -> RaggedArray:
    words = hasher.words(texts_to_bytes(texts))
    counts = np.maximum(words.sizes - rule.shingle_words + 1, 0)
    hashes = hasher.rolling(words.values, rule.shingle_words)
    return RaggedArray(
        hashes[concat_ranges(words.offsets[:-1], counts)], sizes_to_offsets(counts)
    )


def compact_windows(hashes: RaggedArray, min_width: int) -> np.ndarray:
    """Return (left, root, right) for subtrees of at least `min_width` in each row's Cartesian tree, sorted by root.

    All trees are built together, one level at a time. The root of a range is its smallest hash, compared on the upper
    32 bits. A scrambled position breaks ties, which keeps trees shallow for repetitive text. `right` is exclusive.
    """
    multiplier = np.uint64(GOLDEN_RATIO >> 32)
    inverse_multiplier = np.uint64(pow(GOLDEN_RATIO >> 32, -1, 2**32))
    positions = concat_ranges(np.zeros_like(hashes.sizes), hashes.sizes).view(np.uint64)
    keys = np.append(
        hashes.values & HIGH_32_MASK | positions * multiplier & LOW_32_MASK, LOW_32_MASK
    )
    row_starts = hashes.offsets[:-1]
    left = hashes.offsets[:-1]
    right = hashes.offsets[1:]
    levels = [np.empty((3, 0), np.int64)]
    while (has_min_width := right - left >= min_width).any():
        row_starts = row_starts[has_min_width]
        left = left[has_min_width]
        right = right[has_min_width]
        min_keys = np.minimum.reduceat(keys, np.column_stack([left, right]).ravel())[
            ::2
        ]
        root = row_starts + (min_keys * inverse_multiplier & LOW_32_MASK).view(np.int64)
        levels.append(np.stack([left, root, right]))
        left = np.column_stack([left, root + 1]).ravel()
        right = np.column_stack([root, right]).ravel()
        row_starts = np.repeat(row_starts, 2)
    windows = np.hstack(levels)
    return windows[:, np.argsort(windows[1])]


def _signature_runs(hasher: SpanHasher, rule: PassageRule, texts: pa.Array) -> pa.Array:
    """Return each text's signature runs: `count` consecutive passages starting at `first` that share a `signature`.

    `centre` is the offset of one of the MinHash tokens from `first`.
    """
    tokens = _hash_shingles(hasher, rule, texts)
    intervals = _min_hash_intervals(tokens, rule)
    bands = [
        _band_signature_runs(tokens, list(islice(intervals, rule.band_hashes)))
        for _ in range(rule.bands)
    ]
    signature, first, stop, root = map(np.concatenate, zip(*bands))
    position_fields = {
        "first": first - tokens.offsets[tokens.rows_at(first)],
        "count": stop - first,
        "centre": root - first,
    }
    fields = {"signature": signature.view(np.int64)} | {
        name: values.astype(np.int32) for name, values in position_fields.items()
    }
    order = np.argsort(first, kind="stable")
    runs = pa.record_batch(fields).to_struct_array().take(order)
    return to_list_array(runs, np.searchsorted(first[order], tokens.offsets))


def _min_hash_intervals(
    tokens: RaggedArray, rule: PassageRule
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each hash function, yield the passage range (first, stop), root and MinHash of every compact window.

    Trees for several hash functions are built in one batch, since a single level of a few short texts is too small to
    amortize NumPy's overhead.
    """
    num_tokens = len(tokens.values)
    seeds = mix64(np.arange(1, rule.bands * rule.band_hashes + 1, dtype=np.uint64))
    for seed_start, seed_stop in chunk_ranges(
        np.full(len(seeds), num_tokens), HASHES_PER_BATCH
    ):
        hashes = np.concatenate(
            [mix64(tokens.values ^ seed) for seed in seeds[seed_start:seed_stop]]
        )
        left, root, right = compact_windows(
            RaggedArray(
                hashes, sizes_to_offsets(np.tile(tokens.sizes, seed_stop - seed_start))
            ),
            rule.tokens,
        )
        first = np.maximum(left, root - rule.tokens + 1)
        stop = np.minimum(root, right - rule.tokens) + 1
        for offset in num_tokens * np.arange(seed_stop - seed_start):
            window_slice = slice(*np.searchsorted(root, [offset, offset + num_tokens]))
            yield first[window_slice] - offset, stop[window_slice] - offset, root[
                window_slice
            ] - offset, hashes[root[window_slice]]


def _band_signature_runs(
    tokens: RaggedArray, intervals: list[tuple[np.ndarray, ...]]
) -> tuple[np.ndarray, ...]:
    """Build a band's signature runs by intersecting the passage-start intervals of its hash functions."""
    # Each function's intervals partition the passages, so a sweep over all their starts computes the interval join.
    starts = np.sort(np.concatenate([first for first, *_ in intervals]))
    signatures = np.zeros(len(starts), np.uint64)
    stops = np.full(len(starts), len(tokens.values))
    for first, stop, root, min_hash in intervals:
        interval_indices = np.searchsorted(first, starts, "right") - 1
        signatures = mix64(signatures + min_hash[interval_indices])
        stops = np.minimum(stops, stop[interval_indices])
        roots = root[interval_indices]
    offsets = run_offsets(signatures, tokens.rows_at(starts))
    return (
        signatures[offsets[:-1]],
        starts[offsets[:-1]],
        stops[offsets[1:] - 1],
        roots[offsets[:-1]],
    )


def _verify_candidates(
    rule: PassageRule, with_differences: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher()
    for block in iter_text_blocks(batches, *_EXCERPT_COLUMNS):
        comparison = _PassageComparison(hasher, rule, block)
        yield comparison.matches()
        if with_differences:
            yield comparison.novel_passages()
            yield comparison.novel_tokens()


class _PassageComparison:
    """Compare each passage in a block of candidates with its aligned source passage."""

    def __init__(
        self, hasher: SpanHasher, rule: PassageRule, block: pa.RecordBatch
    ) -> None:
        self._width, self._block = rule.tokens, block
        self._own, self._source = candidate, source = [
            _hash_shingles(hasher, rule, block[column]) for column in _EXCERPT_COLUMNS
        ]
        # Passage start offsets, relative to each candidate's tokens.
        counts = candidate.sizes - rule.tokens + 1
        self._passages = RaggedArray(
            concat_ranges(np.zeros_like(counts), counts), sizes_to_offsets(counts)
        )
        self._rows = rows = offsets_to_row_indices(self._passages.offsets)

        shift, candidate_origin, source_origin = (
            block[name].to_numpy()[rows] for name in ("shift", "first", "source_first")
        )
        self._first = candidate_origin + self._passages.values
        source_last = source_origin + source.sizes[rows] - rule.tokens
        aligned_starts = (
            source.offsets[rows]
            + np.clip(self._first + shift, source_origin, source_last)
            - source_origin
        )
        candidate_starts, self._contents = _passage_hashes(
            hasher, candidate, rule.tokens
        )
        # Prefer an exact match anywhere in the source excerpt over the aligned passage.
        all_source_starts, source_hashes = _passage_hashes(hasher, source, rule.tokens)
        exact_match_indices = _find_by_row(
            self._contents, rows, source_hashes, source.rows_at(all_source_starts)
        )
        source_starts = np.where(
            exact_match_indices < 0,
            aligned_starts,
            all_source_starts[exact_match_indices],
        )
        self._source_first = source_origin + source_starts - source.offsets[rows]

        self._differing = differing = np.flatnonzero(exact_match_indices < 0)
        candidate_tokens, source_tokens = (
            (side.values, offsets_to_row_indices(side.offsets))
            for side in (candidate, source)
        )
        self._novel = np.flatnonzero(
            _find_by_row(*candidate_tokens, *source_tokens) < 0
        )
        self._similarity = similarity_upper_bounds(
            candidate, self._novel, candidate_starts, rule.tokens
        )
        to_verify = differing[self._similarity[differing] >= rule.similarity]
        for batch_indices in np.array_split(
            to_verify, len(to_verify) // PASSAGES_PER_BATCH + 1
        ):
            left = sliding_window_view(candidate.values, rule.tokens)[
                candidate_starts[batch_indices]
            ]
            right = sliding_window_view(source.values, rule.tokens)[
                source_starts[batch_indices]
            ]
            union_sizes = _distinct_counts(np.hstack([left, right]))
            self._similarity[batch_indices] = (
                _distinct_counts(left) + _distinct_counts(right) - union_sizes
            ) / union_sizes
        is_earlier_doc = (block["source_id"].to_numpy() < block["doc_id"].to_numpy())[
            rows
        ]
        is_earlier = is_earlier_doc | (
            self._source_first + rule.min_words <= self._first
        )
        self._matched = is_earlier & (self._similarity >= rule.similarity)

    def matches(self) -> pa.RecordBatch:
        """Return the runs of consecutive passages that meet the similarity threshold."""
        match_indices = np.flatnonzero(self._matched)
        offsets = run_offsets(
            self._rows[match_indices], match_indices - np.arange(len(match_indices))
        )
        starts = match_indices[offsets[:-1]]
        passthrough_columns = {
            name: self._block[name].take(self._rows[starts])
            for name in ("source_id", "digest")
        }
        min_similarity = np.minimum.reduceat(
            self._similarity[match_indices], offsets[:-1]
        )
        return self._batch(
            starts,
            np.diff(offsets),
            source_first=self._source_first[starts],
            similarity=min_similarity,
            **passthrough_columns,
        )

    def novel_passages(self) -> pa.RecordBatch:
        """Return a signature run, keyed by passage hash, for each passage absent from the source excerpt."""
        novel_indices = self._differing
        return self._regroup(
            self._contents[novel_indices],
            novel_indices,
            novel_indices + 1,
            novel_indices,
        )

    def novel_tokens(self) -> pa.RecordBatch:
        """For each token absent from the source excerpt, return the run of passages that contain it."""
        novel_positions = self._novel
        offsets = self._passages.offsets
        rows = self._own.rows_at(novel_positions)
        centres = offsets[rows] + novel_positions - self._own.offsets[rows]
        starts = np.maximum(centres - self._width + 1, offsets[rows])
        stops = np.minimum(centres + 1, offsets[rows + 1])
        return self._regroup(self._own.values[novel_positions], starts, stops, centres)

    def _regroup(
        self,
        keys: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        centres: np.ndarray,
    ) -> pa.RecordBatch:
        """Build signature runs keyed by `keys` and `source_id`, so only runs with the same source are grouped."""
        signatures = (
            mix64(keys).view(np.int64)
            ^ self._block["source_id"].to_numpy()[self._rows[starts]]
        )
        unmatched_cumsum = sizes_to_offsets(~self._matched)
        unmatched = unmatched_cumsum[stops] > unmatched_cumsum[starts]
        return self._batch(
            starts,
            stops - starts,
            signature=signatures,
            centre=centres - starts,
            unmatched=unmatched,
        )

    def _batch(
        self, starts: np.ndarray, counts: np.ndarray, **columns: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        doc_ids = self._block["doc_id"].take(self._rows[starts])
        columns |= {"doc_id": doc_ids, "first": self._first[starts], "count": counts}
        null_columns = {
            column.name: pa.nulls(len(starts), column.type)
            for column in _VERIFICATION_SCHEMA
        }
        return pa.record_batch(null_columns | columns, _VERIFICATION_SCHEMA)


def similarity_upper_bounds(
    tokens: RaggedArray, novel_positions: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return an upper bound on each passage's Jaccard similarity to one that lacks the tokens at `novel_positions`.

    `novel_positions` must be sorted. A repeated novel token counts toward the union only at its first occurrence in the
    row, so it is never counted twice.
    """

    def count_per_passage(positions: np.ndarray) -> np.ndarray:
        cumulative_counts = sizes_to_offsets(
            np.bincount(positions, minlength=len(tokens.values))
        )
        return cumulative_counts[starts + width] - cumulative_counts[starts]

    novel_keys = tokens.values[novel_positions], tokens.rows_at(novel_positions)
    distinct_positions = novel_positions[
        _find_by_row(*novel_keys, *novel_keys) == np.arange(len(novel_positions))
    ]
    max_overlap = width - count_per_passage(novel_positions)
    return max_overlap / np.maximum(
        max_overlap + count_per_passage(distinct_positions), 1
    )


def _passage_hashes(
    hasher: SpanHasher, tokens: RaggedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of every passage in `tokens`."""
    starts = concat_ranges(tokens.offsets[:-1], tokens.sizes - width + 1)
    return starts, hasher.spans(tokens.values, starts, starts + width)


def _find_by_row(
    hashes: np.ndarray,
    rows: np.ndarray,
    lookup_hashes: np.ndarray,
    lookup_rows: np.ndarray,
) -> np.ndarray:
    """For each hash, return the first index in `lookup_hashes` with the same value and row, or -1 if there is none."""
    indices = pc.index_in(
        hashes + rows.view(np.uint64),
        pa.array(lookup_hashes + lookup_rows.view(np.uint64)),
    )
    return indices.fill_null(-1).to_numpy()


def _distinct_counts(rows: np.ndarray) -> np.ndarray:
    sorted_rows = np.sort(rows, axis=1)
    return 1 + np.count_nonzero(sorted_rows[:, 1:] != sorted_rows[:, :-1], axis=1)


def _locate_words(texts: pa.Array, word_spans: pa.Array) -> pa.Array:
    """Return each text's word count and its word spans converted to byte spans."""
    data = texts_to_bytes(texts)
    words = find_words(data)
    offsets = sizes_to_offsets(word_spans.value_lengths().to_numpy())
    rows = offsets_to_row_indices(offsets)
    first, stop = (
        bound.to_numpy() + words.offsets[rows]
        for bound in word_spans.flatten().flatten()
    )
    spans = span_array(
        words.starts[first] - data.offsets[rows],
        words.ends[stop - 1] - data.offsets[rows],
        offsets,
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.offsets), spans], ["n_words", "spans"]
    )
