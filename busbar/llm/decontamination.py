"""Benchmark decontamination using a word-level generalised suffix automaton."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busbar.llm.arrays import (
    IS_WORD_BYTE,
    LOWERCASE_TABLE,
    RaggedArray,
    WordSpans,
    texts_to_bytes,
    find_words,
    sizes_to_offsets,
)
from busbar.llm.batches import broadcast, map_texts
from busbar.llm.documents import digest, document_text, with_struct_fields, with_lookup
from busbar.llm.scratch import store
from busbar.llm.spans import SPANS_TYPE, span_array, remove_spans

WINDOW_WORDS = 13
MAX_HIT_PERCENT = 5
AUTOMATON_BYTES = 2**21

_HIT_FIELDS = {
    "n_words": "long",
    "n_hit": "long",
    "longest_match": "long",
    "item_ids": "array<string>",
    "word_spans": SPANS_TYPE,
    "spans": SPANS_TYPE,
}
# Fields passed from earlier shards to the final pass when the benchmark is sharded.
_ACCUMULATED_FIELDS = ("longest_match", "item_ids", "word_spans")
_NORMALISATION_TABLE = (
    np.where(IS_WORD_BYTE, LOWERCASE_TABLE, ord(" ")).astype(np.uint8).tobytes()
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_hit_percent: float = MAX_HIT_PERCENT,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with the passages that match benchmark items (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A match is a hit if it
    has at least `window_words` words or covers a whole item.

    Adds the following columns:

    - `n_words`: number of words in the document.
    - `n_hit`: number of words covered by hits.
    - `longest_match`: length in words of the longest hit from a single item.
    - `item_ids`: distinct ids of the matched items, sorted as strings.
    - `word_spans`, `spans`: merged hit ranges, as word and byte offsets respectively.
    - `clean_text`: the text with those ranges removed.
    - `contaminated`: true if there are hits and they cover at least `max_hit_percent` of the words.

    Null texts in either input have no words, and a null document text gives a null `clean_text`. Items with a null id
    produce hits but are omitted from `item_ids`.

    Before it is broadcast, the benchmark is split into shards of about `automaton_bytes` of text. Each shard needs its
    own automaton and pass over the documents, and only the hits are materialized. Sharding does not affect the result.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), document_text().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0]
    num_shards = math.ceil((total_bytes or 1) / automaton_bytes)
    final_shard, *other_shards = (
        items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == n)
        for n in range(num_shards)
    )
    prior_hits = []
    if other_shards:
        documents = with_lookup(
            documents,
            _materialize_shard_hits(documents, other_shards, window_words),
            digest=digest(document_text()),
        )
        prior_hits = [F.struct(*_ACCUMULATED_FIELDS)]
    annotated = with_struct_fields(
        documents,
        _find_hits(_broadcast_automaton(final_shard, window_words), *prior_hits),
        list(_HIT_FIELDS),
    )
    return annotated.withColumns(
        {
            "clean_text": F.when(
                F.isnotnull("text"),
                remove_spans(document_text(), F.col("spans")).cast("string"),
            ),
            "contaminated": (F.col("n_hit") > 0)
            & (100 * F.col("n_hit") >= max_hit_percent * F.col("n_words")),
        }
    )


def _broadcast_automaton(items: DataFrame, window_words: int) -> Broadcast:
    return broadcast(items.sparkSession, SuffixAutomaton(items.collect(), window_words))


def _find_hits(automaton: Broadcast, *prior_hits: Column) -> Column:
    result_type = ", ".join(
        f"{name} {spark_type}" for name, spark_type in _HIT_FIELDS.items()
    )
    return map_texts(
        partial(_scan_block, automaton), result_type, document_text(), *prior_hits
    )


def _materialize_shard_hits(
    documents: DataFrame, shards: Sequence[DataFrame], window_words: int
) -> DataFrame:
    """Merge the shards' hits into one row per matched text `digest`, holding one automaton in memory at a time."""

    def scan_shard(items: DataFrame) -> DataFrame:
        automaton = _broadcast_automaton(items, window_words)
        hits = with_struct_fields(
            documents.select("text"), _find_hits(automaton), _ACCUMULATED_FIELDS
        ).where("longest_match > 0")
        stored_hits = store(
            hits.select(
                digest(document_text()).alias("digest"), *_ACCUMULATED_FIELDS
            ).distinct(),
            "benchmark-hits",
        )
        automaton.destroy()
        return stored_hits

    merged_hits = (
        reduce(DataFrame.unionByName, map(scan_shard, shards))
        .groupBy("digest")
        .agg(
            F.max("longest_match").alias("longest_match"),
            *(
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("item_ids", "word_spans")
            ),
        )
    )
    return store(merged_hits, "merged-hits")


class SuffixAutomaton:
    """Generalised suffix automaton that accepts any word n-gram of any item and maps match windows to item ids."""

    def __init__(
        self, items: Iterable[tuple[str | None, str]], window_words: int
    ) -> None:
        self.vocabulary: dict[bytes, int] = {}
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._window_words = window_words
        tokenized_items = []
        for item_id, text in items:
            words = text.encode().translate(_NORMALISATION_TABLE).split()
            tokens = [
                self.vocabulary.setdefault(word, len(self.vocabulary)) for word in words
            ]
            state = 0
            for token in tokens:
                state = self._extend(state, token)
            if tokens:
                tokenized_items.append((item_id, tokens))
        self.shortest_window = min(
            [window_words, *(len(tokens) for _, tokens in tokenized_items)]
        )
        self._windows = self._place_windows(tokenized_items, window_words)

    def hits(
        self, tokens: Sequence[int]
    ) -> Iterator[tuple[int, int, int, set[str | None]]]:
        """Yield (start, end, length of the longest hit ending with the window, item ids) for each matched window."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        state = match_length = 0
        for end, token in enumerate(tokens, 1):
            while state and token not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            state = transitions[state].get(token, 0)
            match_length = match_length + 1 if state else 0
            for size, item_ids in self._windows[state]:
                if size <= match_length:
                    yield end - size, end, (
                        match_length if size == self._window_words else size
                    ), item_ids

    def _extend(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state({}, 0, self._lengths[state] + 1)
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest sequence is that of `state` plus `token`, cloning a longer state if needed."""
        target = self._moves[state][token]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._lengths[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _place_windows(
        self, items: Sequence[tuple[str | None, list[int]]], window_words: int
    ) -> list[tuple]:
        """Return, for each state, the (size, item ids) of the windows that are suffixes of its longest sequence."""
        window_by_state: dict[int, tuple[int, set[str | None]]] = {}
        for item_id, tokens in items:
            size, state = min(window_words, len(tokens)), 0
            for end, token in enumerate(tokens, 1):
                state = self._moves[state][token]
                while self._lengths[self._links[state]] >= size:
                    state = self._links[state]
                if end >= size:
                    window_by_state.setdefault(state, (size, set()))[1].add(item_id)
        windows: list[tuple] = [()] * len(self._moves)
        for state in sorted(range(1, len(windows)), key=self._lengths.__getitem__):
            windows[state] = windows[self._links[state]] + (
                (window_by_state[state],) if state in window_by_state else ()
            )
        return windows


def _scan_block(
    shared: Broadcast, texts: pa.Array, earlier: pa.Array | None = None
) -> pa.Array:
    """Scan a block of texts with the broadcast automaton and merge in any hits from earlier shards."""
    automaton: SuffixAutomaton = shared.value
    text_bytes = texts_to_bytes(texts)
    words = find_words(text_bytes)
    tokens = RaggedArray(
        _lookup_token_ids(text_bytes, words, automaton.vocabulary), words.offsets
    )
    hit_mask = np.zeros(len(tokens.values), np.uint8)
    longest_match = [0] * len(texts)
    item_ids_by_row: dict[int, set[str | None]] = defaultdict(set)

    for row, prior_hits in enumerate([] if earlier is None else earlier.to_pylist()):
        longest_match[row], item_ids_by_row[row] = prior_hits[
            "longest_match"
        ] or 0, set(prior_hits["item_ids"] or ())
        for span in prior_hits["word_spans"] or ():
            hit_mask[words.offsets[row] :][span["start"] : span["end"]] = 1

    # An out-of-vocabulary word resets the automaton, so only scan runs of known words long enough to hold a window.
    known_runs = _runs(tokens.values >= 0, words.offsets)
    is_long_enough = known_runs.ends - known_runs.starts >= automaton.shortest_window
    run_starts = known_runs.starts[is_long_enough]
    run_ends = known_runs.ends[is_long_enough]
    for row, run_start, run_end in zip(
        tokens.rows_at(run_starts).tolist(), run_starts.tolist(), run_ends.tolist()
    ):
        for start, end, match_length, item_ids in automaton.hits(
            tokens.values[run_start:run_end].tolist()
        ):
            hit_mask[run_start + start : run_start + end] = 1
            longest_match[row] = max(longest_match[row], match_length)
            item_ids_by_row[row] |= item_ids

    hit_runs = _runs(hit_mask, words.offsets)
    rows = tokens.rows_at(hit_runs.starts)
    first_word = words.offsets[rows]
    first_byte = text_bytes.offsets[rows]
    columns = [
        tokens.sizes,
        np.diff(sizes_to_offsets(hit_mask)[words.offsets]),
        np.array(longest_match, np.int64),
        pa.array(
            [sorted(item_ids_by_row[row] - {None}) for row in range(len(texts))],
            pa.list_(pa.string()),
        ),
        span_array(
            hit_runs.starts - first_word, hit_runs.ends - first_word, hit_runs.offsets
        ),
        span_array(
            words.starts[hit_runs.starts] - first_byte,
            words.ends[hit_runs.ends - 1] - first_byte,
            hit_runs.offsets,
        ),
    ]
    return pa.StructArray.from_arrays(columns, list(_HIT_FIELDS))


def _lookup_token_ids(
    text_bytes: RaggedArray, words: WordSpans, vocabulary: dict[bytes, int]
) -> np.ndarray:
    """Return the token id of each word, or -1 if it is not in the vocabulary."""
    word_bytes = LOWERCASE_TABLE.take(
        text_bytes.values[IS_WORD_BYTE.take(text_bytes.values)]
    )
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(words.ends - words.starts)),
        pa.py_buffer(word_bytes),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(words.starts), buffers
    ).dictionary_encode()
    token_ids = [
        vocabulary.get(word, -1)
        for word in encoded.dictionary.to_numpy(zero_copy_only=False)
    ]
    return np.array(token_ids, np.int64)[encoded.indices.to_numpy()]


def _runs(flags: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Return the maximal runs of consecutive flagged words within each text."""
    return find_words(
        RaggedArray(flags.view(np.uint8), offsets), np.array([False, True])
    )
