"""Document fingerprinting by winnowing, using only built-in Spark functions.

Implements Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", over word
k-grams. Every step is a per-row array expression, so no shuffle is needed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busbar.llm.documents import document_text

GRAM_WORDS = 5
WINDOW = 8

# Each Kana or Han character is a separate token, since these scripts do not delimit words with spaces.
_UNSPACED_SCRIPT_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+|[{_UNSPACED_SCRIPT_RANGES}]"
_POSITION_MASK = 2**32 - 1


def fingerprint_documents(
    documents: DataFrame, gram_words: int = GRAM_WORDS, window: int = WINDOW
) -> DataFrame:
    """Add a `fingerprint` column computed by `winnow`. Null texts get an empty fingerprint, and ids are ignored."""
    return documents.withColumn(
        "fingerprint", winnow(document_text(), gram_words, window)
    )


def winnow(text: Column, gram_words: int = GRAM_WORDS, window: int = WINDOW) -> Column:
    """Return a text's selected k-grams in order, each as its `hash` and the zero-based `position` of its first word.

    Words are case-insensitive runs of letters and digits. In each window of `window` consecutive k-grams, the one with
    the smallest hash is selected, comparing the upper 32 bits and taking the rightmost on ties. Two texts that share
    `window + gram_words - 1` consecutive words therefore share a selected hash, whose positions locate the match. A
    text shorter than a window is treated as one window, and a text shorter than a k-gram is padded to one. Returns an
    empty array if the text is null or has no words.
    """
    if gram_words < 1 or window < 1:
        raise ValueError("A k-gram needs a word, and a window a k-gram.")

    def select_grams(gram_hashes: Column) -> Column:
        # Store the inverted position in the lower 32 bits so that the rightmost of tied hashes has the smallest key.
        keys = F.transform(
            gram_hashes,
            lambda gram_hash, position: gram_hash.bitwiseOR(_POSITION_MASK) - position,
        )
        min_keys = F.array_distinct(
            _sliding_reduce(keys, window, lambda left, right, _: F.least(left, right))
        )
        positions = F.transform(
            min_keys,
            lambda key: F.bitwise_not(key).bitwiseAND(_POSITION_MASK).cast("int"),
        )
        return F.transform(
            positions,
            lambda pos: F.struct(gram_hashes[pos].alias("hash"), pos.alias("position")),
        )

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)
    word_hashes = F.transform(words, lambda word: F.xxhash64(F.lower(word)))
    return _let(
        _sliding_reduce(word_hashes, gram_words, _combine_rolling_hashes), select_grams
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    return F.coalesce(
        F.try_divide(
            intersection_size, F.size(F.array_union(left["hash"], right["hash"]))
        ),
        F.lit(1.0),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated `position:hash` pairs, with hashes in hexadecimal."""
    pairs = F.transform(
        fingerprint,
        lambda gram: F.concat(gram["position"], F.lit(":"), F.hex(gram["hash"])),
    )
    return F.lower(F.array_join(pairs, ","))


def _combine_rolling_hashes(left: Column, right: Column, right_words: int) -> Column:
    """Combine two cyclic polynomial (Buzhash) hashes: rotate `left` by one bit per word in `right`, then XOR."""
    shift = right_words % 64
    return (
        F.shiftleft(left, shift)
        .bitwiseOR(F.shiftrightunsigned(left, 64 - shift))
        .bitwiseXOR(F.nvl(right, F.lit(0)))
    )


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column, int], Column]
) -> Column:
    """Reduce each sliding window of `width` values in O(log width) passes. A shorter array is a single window.

    `combine` takes the aggregates of two adjacent ranges and the width of the second. The second aggregate is null
    past the end of the array.
    """

    def merge(left: Column, left_width: int, right: Column, right_width: int) -> Column:
        return F.zip_with(
            left,
            F.slice(right, left_width + 1, F.size(right)),
            lambda a, b: combine(a, b, right_width),
        )

    def reduce_windows(elements: Column, size: int) -> Column:
        if size == 1:
            return elements
        if size % 2:
            return merge(reduce_windows(elements, size - 1), size - 1, elements, 1)
        return _let(
            reduce_windows(elements, size // 2),
            lambda half: merge(half, size // 2, half, size // 2),
        )

    def reduce_full_windows(elements: Column) -> Column:
        return F.slice(
            reduce_windows(elements, width),
            1,
            F.greatest(F.size(elements) - width + 1, F.lit(1)),
        )

    return _let(values, reduce_full_windows)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
