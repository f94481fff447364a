"""NumPy representations of a block of texts: bytes, code points, words and hashes."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOW_32_MASK = np.uint64(2**32 - 1)
HIGH_32_MASK = ~LOW_32_MASK

# Byte lookup tables for ASCII lowercasing and for detecting word bytes (ASCII alphanumerics and all non-ASCII).
LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IS_WORD_BYTE = np.array([value >= 0x80 or chr(value).isalnum() for value in range(256)])

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in `values`."""
        return np.searchsorted(self.offsets, positions, "right") - 1


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index for every position in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)` into one array."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with identical keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive (start, stop) ranges, each within `target_size` when its last row is excluded."""
    return pairwise(run_offsets(sizes_to_offsets(sizes)[:-1] // target_size).tolist())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lists_to_ragged(lists: pa.Array, dtype: type) -> RaggedArray:
    """Convert an Arrow array of non-null numeric lists to a `RaggedArray`, reinterpreting the bits as `dtype`."""
    return RaggedArray(
        lists.flatten().to_numpy().view(dtype),
        sizes_to_offsets(lists.value_lengths().to_numpy()),
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text. Texts must be non-null."""
    return pc.binary_length(texts).to_numpy()


def texts_to_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of each text's bytes. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_to_code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each text. Texts must be non-null."""
    encoded = texts_to_bytes(texts).values.tobytes().decode().encode("utf-32-le")
    return RaggedArray(
        np.frombuffer(encoded, "<u4"),
        sizes_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a block; text `i` contains the words at indices `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_words(
    texts: RaggedArray, is_word_byte: np.ndarray = IS_WORD_BYTE
) -> WordSpans:
    """Tokenize each text into maximal runs of bytes for which `is_word_byte` is true."""
    in_word = is_word_byte.take(texts.values)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return WordSpans(
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, texts.offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def mix64_scalar(value: int) -> int:
    """Compute `mix64` for the low 64 bits of a single integer."""
    value %= 2**64
    value = (value ^ (value >> 30)) * MIX_MULTIPLIERS[0] % 2**64
    value = (value ^ (value >> 27)) * MIX_MULTIPLIERS[1] % 2**64
    return value ^ (value >> 31)


class SpanHasher:
    """Computes 64-bit polynomial hashes of array spans, each in constant time after one prefix-sum pass."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def spans(
        self, values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Hash `values[start:end]` for each (start, end) pair."""
        if len(values) >= len(self._powers):
            self._powers = np.cumprod(np.full(len(values) + 1, GOLDEN_RATIO, np.uint64))
            self._inverses = np.cumprod(
                np.full(len(values) + 1, pow(GOLDEN_RATIO, -1, 2**64), np.uint64)
            )
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.add(values, np.uint64(1), out=prefix_sums[1:])
        prefix_sums[1:] *= self._powers[: len(values)]
        np.cumsum(prefix_sums, out=prefix_sums)
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts])

    def rolling(self, values: np.ndarray, window_size: int) -> np.ndarray:
        """Hash every sliding window of `window_size` values."""
        num_windows = max(len(values) - window_size + 1, 0)
        return self.spans(
            values, slice(0, num_windows), slice(window_size, window_size + num_windows)
        )

    def words(self, texts: RaggedArray) -> RaggedArray:
        """Hash the words of each text after lowercasing ASCII letters."""
        words = find_words(texts)
        return RaggedArray(
            self.spans(LOWERCASE_TABLE.take(texts.values), words.starts, words.ends),
            words.offsets,
        )
