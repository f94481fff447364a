"""Document quality scoring with k-nearest neighbours (k-NN) in a latent semantic analysis (LSA) space.

Each text is a TF-IDF vector of two kinds of hashed features: words and token shapes. A shape encodes a token's
character classes, its length and whether it repeats a recent token. Low-quality text often has the same vocabulary as
good prose and differs only in its token shapes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busbar.llm.arrays import (
    IS_WORD_BYTE,
    SpanHasher,
    texts_to_bytes,
    find_words,
    mix64,
    offsets_to_row_indices,
)
from busbar.llm.batches import broadcast, map_texts, iter_text_blocks
from busbar.llm.documents import document_text
from busbar.llm.samples import (
    SampleSize,
    TermCounts,
    sample_texts,
    collect_terms,
    labelled_texts,
    build_text_index,
)

TERMS_PER_KIND = 2**10
TERMS = 2 * TERMS_PER_KIND
DIMENSIONS = 64
NEIGHBOURS = 5
THRESHOLD = 0.7
SAMPLE = SampleSize(rows=8_192)
ROWS_PER_BATCH = 256
POWER_ITERATIONS = 8

_IS_TOKEN_BYTE = np.array([not bytes([value]).isspace() for value in range(256)])
# Maps each byte to its shape: "A" for uppercase, "0" for digits, "a" for other word bytes. Punctuation is unchanged.
_SHAPE_TABLE = np.array(
    [
        (
            ord("A" if 65 <= value <= 90 else "0" if 48 <= value <= 57 else "a")
            if IS_WORD_BYTE[value]
            else value
        )
        for value in range(256)
    ],
    np.uint64,
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted k-NN model: `idf` weights, latent `axes`, and the unit `vectors` and `labels` of the training texts."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the L2-normalised embedding of each text, or a zero vector for a text with no tokens."""
        return _normalize_rows(
            np.vstack(
                [
                    block @ self.axes
                    for block in _weighted_blocks(count_terms(texts), self.idf)
                ]
            )
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the mean label of each text's nearest neighbours, including ties, weighted by cosine similarity."""
        vectors = self.embed(texts)
        scores = np.full(len(texts), self.labels.mean())
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(texts), ROWS_PER_BATCH):
            similarities = vectors[start : start + ROWS_PER_BATCH] @ self.vectors.T
            # The tolerance prevents floating-point error from breaking ties.
            cutoffs = np.maximum(
                np.partition(similarities, -k, axis=1)[:, [-k]] - 1e-9, 1e-9
            )
            rows, neighbour_indices = np.nonzero(similarities >= cutoffs)
            weights = similarities[rows, neighbour_indices]
            weight_sums = np.bincount(rows, weights, len(similarities))
            label_sums = np.bincount(
                rows, weights * self.labels[neighbour_indices], len(similarities)
            )
            np.divide(
                label_sums,
                weight_sums,
                out=scores[start : start + ROWS_PER_BATCH],
                where=weight_sums > 0,
            )
        return scores.round(9)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: SampleSize = SAMPLE,
    dimensions: int = DIMENSIONS,
    neighbours: int = NEIGHBOURS,
) -> QualityModel:
    """Fit a quality model on `labels` (`doc_id`, `label`), where 1 is high quality and 0 is low quality.

    Document frequencies are computed over all documents. The latent axes and training vectors come from a sample of
    the labelled texts, which limits the model to `sample_size.rows` by `dimensions` values. Duplicate texts count once,
    with their mean label. Labels other than 0 or 1, null labels, and labels of unknown or null ids are ignored. If no
    valid labels remain, every score is 0.5.
    """
    sampled_rows = sample_texts(
        labelled_texts(build_text_index(documents), labels), sample_size
    )
    if not sampled_rows:
        return QualityModel(
            np.ones(TERMS),
            np.zeros((TERMS, 1)),
            np.zeros((1, 1)),
            np.array([0.5]),
            neighbours,
        )
    idf = _inverse_document_frequencies(documents)
    counts = collect_terms(documents, [row.key for row in sampled_rows], count_terms)
    tfidf = np.vstack(
        [block.astype(np.float32) for block in _weighted_blocks(counts, idf)]
    )
    axes = _leading_axes(tfidf, dimensions)
    vectors = _normalize_rows(
        np.vstack([block @ axes for block in _weighted_blocks(counts, idf)])
    )
    return QualityModel(
        idf, axes, vectors, np.array([row.label for row in sampled_rows]), neighbours
    )


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a quality `score` from 0 to 1, and `predicted`, which is 1 when the score is at least `threshold`.

    The score depends only on the text. A text with no similar training text, such as a null or blank one, gets the
    mean label.
    """
    broadcast_model = broadcast(documents.sparkSession, model)
    score = map_texts(
        lambda texts: pa.array(broadcast_model.value.scores(texts)),
        "double",
        document_text(),
    )
    return documents.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def count_terms(texts: pa.Array) -> TermCounts:
    """Count hashed terms per text, with words in the lower half of the term ids and token shapes in the upper half."""
    data, hasher = texts_to_bytes(texts), SpanHasher()
    words = hasher.words(data)
    tokens = find_words(data, _IS_TOKEN_BYTE)
    rows = offsets_to_row_indices(tokens.offsets)
    token_hashes = hasher.spans(data.values, tokens.starts, tokens.ends) + rows.view(
        np.uint64
    )
    is_repeat = np.zeros(len(rows), np.uint64)
    for lag in (1, 2, 3):
        is_repeat[lag:] |= token_hashes[lag:] == token_hashes[:-lag]
    first, middle, last = (
        _SHAPE_TABLE[data.values[pos]]
        for pos in (tokens.starts, (tokens.starts + tokens.ends) // 2, tokens.ends - 1)
    )
    length_bucket = np.log2(tokens.ends - tokens.starts).astype(np.uint64)
    shape_hashes = mix64(
        first << 32 | middle << 24 | last << 16 | length_bucket << 8 | is_repeat
    )
    return TermCounts.of(
        np.concatenate([offsets_to_row_indices(words.offsets), rows]),
        np.concatenate(
            [
                words.values % TERMS_PER_KIND,
                TERMS_PER_KIND + shape_hashes % TERMS_PER_KIND,
            ]
        ),
        len(texts),
    )


def _inverse_document_frequencies(documents: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's document frequencies, with its document count as an extra last element."""
        totals = np.zeros(TERMS + 1, np.int64)
        for block in iter_text_blocks(batches, "text"):
            totals += np.append(
                np.bincount(count_terms(block["text"]).terms, minlength=TERMS),
                len(block),
            )
        yield pa.record_batch({"totals": [totals]})

    partial_totals = documents.select(document_text().alias("text")).mapInArrow(
        count_doc_freqs, "totals array<long>"
    )
    total_rows = (
        partial_totals.select(F.posexplode("totals"))
        .groupBy("pos")
        .sum("col")
        .collect()
    )
    totals = np.array([total for _, total in sorted(total_rows)])
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))


def _weighted_blocks(counts: TermCounts, idf: np.ndarray) -> Iterator[np.ndarray]:
    """Yield dense blocks of TF-IDF rows, with word and shape features L2-normalised separately."""
    for start in range(0, counts.height, ROWS_PER_BATCH):
        entries = slice(*np.searchsorted(counts.rows, [start, start + ROWS_PER_BATCH]))
        terms = counts.terms[entries]
        block = np.zeros((min(ROWS_PER_BATCH, counts.height - start), TERMS))
        block[counts.rows[entries] - start, terms] = (
            np.sqrt(counts.counts[entries]) * idf[terms]
        )
        yield _normalize_rows(block.reshape(-1, TERMS_PER_KIND)).reshape(-1, TERMS)


def _leading_axes(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the top right singular vectors by randomised subspace iteration (Halko, Martinsson and Tropp)."""
    basis = np.random.default_rng(0).standard_normal(
        (TERMS, min(2 * dimensions, TERMS)), np.float32
    )
    for _ in range(POWER_ITERATIONS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    rotation = np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:dimensions]
    return (basis @ rotation.T).astype(np.float64)


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
