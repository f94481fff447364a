"""SentencePiece BPE encoding and decoding, with deterministic BPE-dropout.

Candidate merges of adjacent pieces are held in a priority queue, highest score first and leftmost on ties. Each merge
popped from the queue is applied or skipped based on a hash of (seed, document, position, piece). This is a
deterministic version of "BPE-Dropout" (Provilkov, Emelianenko and Voita), so a retried task writes the same tokens.
"""

import heapq
import os
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busbar.llm.arrays import (
    GOLDEN_RATIO,
    RaggedArray,
    texts_to_bytes,
    texts_to_code_points,
    to_list_array,
    mix64,
    mix64_scalar,
    sizes_to_offsets,
    chunk_ranges,
    concat_ranges,
)
from busbar.llm.batches import broadcast, map_texts
from busbar.llm.documents import document_text, with_struct_fields

MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1
SEED = 42

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
SYMBOLS_PER_BATCH = 2**16
LOCKSTEP_SYMBOLS = 48
_NO_PIECE = -1
_MAX_RANK = 2**30
_NO_MERGE_PRIORITY = _MAX_RANK << 32


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a BPE model. The last entry of `merged`, `priorities` and `characters` is the miss sentinel."""

    surfaces: pa.Array
    characters: np.ndarray
    bytes: np.ndarray
    unknown: int
    pairs: pd.Index
    merged: np.ndarray
    priorities: np.ndarray

    def slots(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index in `pairs` of each pair of pieces, or -1 if it is not found."""
        return self.pairs.get_indexer(
            left.astype(np.int64) * len(self.surfaces) + right
        )

    def merge(self, left: int, right: int) -> int:
        """Return the id of the merged piece, or -1 if the two pieces cannot be merged."""
        pair = left * len(self.surfaces) + right
        return (
            self.merged.item(self.pairs.get_loc(pair))
            if pair in self.pairs
            else _NO_PIECE
        )


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a BPE model, by default `MODEL_FILE` in `TOKENIZER_DIR`. It must have byte fallback and no normalisation."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    size = model.vocab_size()
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    if (
        not all(map(model.is_byte, byte_ids))
        or model.normalize("ﬁ  A").replace(SPACE_MARK, " ") != " ﬁ  A"
    ):
        raise ValueError(
            f"{model_path} cannot be lossless: it normalises text or has no byte fallback."
        )

    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = [
        n for n in range(size) if not any(check(n) for check in special_checks)
    ]
    ids = {model.id_to_piece(n).replace(SPACE_MARK, " "): n for n in normal_ids}
    surfaces = {n: piece.encode() for piece, n in ids.items()} | {
        n: bytes([value]) for value, n in enumerate(byte_ids)
    }
    char_ids = {ord(piece): n for piece, n in ids.items() if len(piece) == 1}
    characters = np.full(max(char_ids) + 2, model.unk_id(), np.int32)
    characters[list(char_ids)] = list(char_ids.values())

    # Include characters that are adjacent in any piece, even if they do not merge, so no merge spans an unlisted pair.
    pairs = {pair: _NO_PIECE for piece in ids for pair in pairwise(piece)}
    pairs |= {
        (piece[:split], piece[split:]): n
        for piece, n in ids.items()
        for split in range(1, len(piece))
    }
    merged = {
        ids[left] * size + ids[right]: n
        for (left, right), n in pairs.items()
        if left in ids and right in ids
    }
    ranks = np.unique([-model.get_score(n) for n in range(size)], return_inverse=True)[
        1
    ]
    return Vocabulary(
        surfaces=pa.array(
            [surfaces.get(n, b"") for n in range(size)], pa.large_binary()
        ),
        characters=characters,
        bytes=np.array(byte_ids, np.int32),
        unknown=model.unk_id(),
        pairs=pd.Index(list(merged), dtype=np.int64),
        merged=np.array([*merged.values(), _NO_PIECE], np.int32),
        priorities=np.append(ranks, _MAX_RANK).astype(np.int64) << 32,
    )


def encode(
    documents: DataFrame,
    model_path: str | None = None,
    dropout: float = DROPOUT,
    seed: int = SEED,
) -> DataFrame:
    """Add each text's `token_ids`, and a `round_trip` flag that is true if they decode to the original text.

    Each merge is skipped with probability `dropout`. The segmentation varies with `seed` and `doc_id`; duplicate rows
    get the same one, and a null id is treated like any other id. Without dropout the ids match SentencePiece's,
    except that a literal U+2581 is encoded as bytes so that it does not decode to a space. Null and empty texts have
    no tokens.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout is a probability.")
    vocabulary = broadcast(documents.sparkSession, load_vocabulary(model_path))
    key = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"))
    encoded = map_texts(
        partial(_encode_block, vocabulary, dropout),
        "token_ids array<int>, round_trip boolean",
        document_text(),
        key,
    )
    return with_struct_fields(documents, encoded, ["token_ids", "round_trip"])


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode the `token_ids` column into a new `decoded_text` column.

    A null list is treated as empty. Null, unknown, control and out-of-range ids produce no text, and byte pieces that
    are not valid UTF-8 become replacement characters.
    """
    vocabulary = broadcast(df.sparkSession, load_vocabulary(model_path))

    @F.arrow_udf("binary")
    def decode_tokens(token_ids: pa.Array) -> pa.Array:
        ids = token_ids.flatten().fill_null(_NO_PIECE).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(vocabulary.value.surfaces)),
            ids,
            vocabulary.value.unknown,
        )
        offsets = sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        return _decode(vocabulary.value, RaggedArray(ids, offsets))

    return df.withColumn(
        "decoded_text", F.make_valid_utf8(decode_tokens("token_ids").cast("string"))
    )


def _decode(vocabulary: Vocabulary, tokens: RaggedArray) -> pa.Array:
    pieces = texts_to_bytes(vocabulary.surfaces.take(tokens.values))
    buffers = [
        None,
        pa.py_buffer(pieces.offsets[tokens.offsets]),
        pa.py_buffer(pieces.values),
    ]
    texts = pa.Array.from_buffers(pa.large_binary(), len(tokens.offsets) - 1, buffers)
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    ).cast(pa.binary())


def _encode_block(
    shared: Broadcast, dropout: float, texts: pa.Array, keys: pa.Array
) -> pa.Array:
    vocabulary: Vocabulary = shared.value
    raw = texts_to_code_points(texts)
    # The model expects a space before the first word.
    non_empty = raw.sizes > 0
    text = RaggedArray(
        np.insert(raw.values, raw.offsets[:-1][non_empty], ord(" ")),
        sizes_to_offsets(raw.sizes + non_empty),
    )
    pieces = vocabulary.characters.take(text.values, mode="clip")
    slots = vocabulary.slots(pieces, np.roll(pieces, -1))
    slots[text.offsets[1:][non_empty] - 1] = -1
    seeds = concat_ranges(keys.to_numpy(), text.sizes).view(np.uint64) * np.uint64(
        GOLDEN_RATIO
    )

    segment_offsets = np.concatenate([[0], np.flatnonzero(slots < 0) + 1])
    for start, stop in chunk_ranges(np.diff(segment_offsets), SYMBOLS_PER_BATCH):
        chunk = slice(segment_offsets[start], segment_offsets[stop])
        merge_queue = _MergeQueue(
            vocabulary, pieces[chunk], slots[chunk], seeds[chunk], dropout
        )
        merge_queue.process(segment_offsets[start : stop + 1] - segment_offsets[start])

    tokens = _apply_byte_fallback(vocabulary, pieces, text)
    round_trip = pc.equal(_decode(vocabulary, tokens), texts.cast(pa.binary()))
    token_ids = to_list_array(tokens.values, tokens.offsets)
    return pa.StructArray.from_arrays(
        [token_ids, round_trip], ["token_ids", "round_trip"]
    )


def _apply_byte_fallback(
    vocabulary: Vocabulary, pieces: np.ndarray, text: RaggedArray
) -> RaggedArray:
    """Return the pieces that remain after merging, replacing each unknown character with its UTF-8 byte pieces."""
    positions = np.flatnonzero(pieces != _NO_PIECE)
    unknown_indices = np.flatnonzero(pieces[positions] == vocabulary.unknown)
    code_points = text.values[positions[unknown_indices]]
    counts = np.ones(len(positions), np.int64)
    counts[unknown_indices] += np.searchsorted(
        [0x80, 0x800, 0x10000], code_points, "right"
    )
    offsets = sizes_to_offsets(counts)
    tokens = np.repeat(pieces[positions], counts)
    utf8_bytes = np.frombuffer(
        code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    tokens[concat_ranges(offsets[unknown_indices], counts[unknown_indices])] = (
        vocabulary.bytes[utf8_bytes]
    )
    return RaggedArray(tokens, offsets[np.searchsorted(positions, text.offsets)])


class _MergeQueue:
    """A priority queue of pending merges over a linked list of pieces, indexed by the position of the left piece.

    `pieces` is merged in place. Merges never cross a segment boundary (a segment is usually a word), so segments are
    independent and can be processed together in vectorised steps. `seeds` holds the dropout seed for each position.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        pieces: np.ndarray,
        slots: np.ndarray,
        seeds: np.ndarray,
        dropout: float,
    ) -> None:
        positions = np.arange(len(pieces) + 1)
        self._vocabulary = vocabulary
        self._pieces = pieces
        self._places = seeds
        self._skip_below = round(dropout * 2**32)
        self._following = positions + 1
        self._preceding = positions - 1
        self._candidates = np.append(vocabulary.merged[slots], _NO_PIECE)
        self._entries = vocabulary.priorities[self._candidates] | positions

    def process(self, segment_offsets: np.ndarray) -> None:
        """Process all pending merges in each segment delimited by `segment_offsets`."""
        sizes = np.diff(segment_offsets)
        bounds = np.column_stack([segment_offsets[:-1], segment_offsets[1:]])
        self._process_by_scanning(bounds[(sizes > 1) & (sizes <= LOCKSTEP_SYMBOLS)])
        for start, end in bounds[sizes > LOCKSTEP_SYMBOLS].tolist():
            self._process_with_heap(start, end)

    def _process_by_scanning(self, bounds: np.ndarray) -> None:
        while len(bounds):
            top_entries = np.minimum.reduceat(self._entries, bounds.ravel())[::2]
            active = np.flatnonzero(top_entries < _NO_MERGE_PRIORITY)
            bounds = bounds.take(active, axis=0)
            self._step(top_entries[active], bounds)

    def _step(self, top_entries: np.ndarray, bounds: np.ndarray) -> None:
        """Pop each segment's highest-priority merge and apply it unless dropout skips it."""
        pos = top_entries & 0xFFFFFFFF
        self._entries[pos] = _NO_MERGE_PRIORITY
        merged = self._candidates[pos]
        accepted = np.flatnonzero(
            mix64(self._places[pos] + merged.view(np.uint64)) >> 32 >= self._skip_below
        )
        pos = pos[accepted]
        bounds = bounds.take(accepted, axis=0)
        right = self._following[pos]
        next_pos = self._following[right]
        self._pieces[pos], self._pieces[right], self._entries[right] = (
            merged[accepted],
            _NO_PIECE,
            _NO_MERGE_PRIORITY,
        )
        self._following[pos], self._preceding[next_pos] = next_pos, pos

        left = np.concatenate(
            [self._preceding[pos[pos > bounds[:, 0]]], pos[next_pos < bounds[:, 1]]]
        )
        slots = self._vocabulary.slots(
            self._pieces[left], self._pieces[self._following[left]]
        )
        self._candidates[left] = candidates = self._vocabulary.merged[slots]
        self._entries[left] = self._vocabulary.priorities.take(candidates) | left

    def _process_with_heap(self, start: int, end: int) -> None:
        """Apply a long segment's merges one at a time using a heap, as repeated scans would take quadratic time."""
        arrays = (
            self._pieces,
            self._following,
            self._preceding,
            self._candidates,
            self._entries,
            self._places,
        )
        pieces, following, preceding, candidates, entries, seeds = map(
            memoryview, arrays
        )
        heap = sorted(entries[start:end])
        while heap and heap[0] < _NO_MERGE_PRIORITY:
            entry = heapq.heappop(heap)
            pos = entry & 0xFFFFFFFF
            if (
                entry != entries[pos]
                or mix64_scalar(seeds[pos] + candidates[pos]) >> 32 < self._skip_below
            ):
                continue
            right = following[pos]
            next_pos = following[right]
            pieces[pos], pieces[right], entries[pos], entries[right] = (
                candidates[pos],
                _NO_PIECE,
                _NO_MERGE_PRIORITY,
                _NO_MERGE_PRIORITY,
            )
            following[pos], preceding[next_pos] = next_pos, pos
            for left in [preceding[pos]] * (pos > start) + [pos] * (next_pos < end):
                candidates[left] = self._vocabulary.merge(
                    pieces[left], pieces[following[left]]
                )
                entries[left] = (
                    self._vocabulary.priorities.item(candidates[left]) | left
                )
                heapq.heappush(heap, entries[left])
