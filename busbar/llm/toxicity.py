"""Toxicity scoring with a positive-unlabelled (PU) classifier.

No text is treated as a known negative. The negative-class loss is estimated as the loss on unlabelled texts minus the
contribution of the toxic texts among them, clipped at zero (Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled
learning with non-negative risk estimator"). The model is a logistic regression on the square roots of hashed term
frequencies. Its weights are sparse and non-negative, so benign words cannot offset toxic ones.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busbar.llm.arrays import (
    SpanHasher,
    texts_to_bytes,
    to_list_array,
    offsets_to_row_indices,
)
from busbar.llm.batches import broadcast, map_texts
from busbar.llm.documents import document_text
from busbar.llm.samples import (
    SampleSize,
    TermCounts,
    sample_texts,
    collect_terms,
    labelled_texts,
    build_text_index,
)
from busbar.llm.scratch import store

TERM_BITS = 31
THRESHOLD = 0.7
TOXIC_SAMPLE = SampleSize(rows=4_000, text_bytes=2**24)
UNLABELLED_SAMPLE = SampleSize(rows=12_000, text_bytes=2**25)
STEPS = 200
LEARNING_RATE = 0.3
SPARSITY = 3e-6
# Feature selection thresholds: the estimated toxic fraction of the texts that contain a term, and the term's
# log-likelihood ratio against chance (its evidence).
MIN_TOXIC_SHARE = 0.28
MIN_EVIDENCE = 2.0
# The evidence at which a term's shrinkage factor is 0.5. The factor approaches 1 as the evidence grows.
HALF_WEIGHT_EVIDENCE = 10.0
FREQUENCY_UNIT = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with sorted hashed `terms` and their `weights`. `bias` is the log odds if no term matches."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns, values = _build_sparse_features(count_words(texts), self.terms)
        return _sigmoid(
            self.bias + np.bincount(rows, values * self.weights[columns], len(texts))
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    toxic_sample: SampleSize = TOXIC_SAMPLE,
    unlabelled_sample: SampleSize = UNLABELLED_SAMPLE,
) -> ToxicityModel:
    """Fit a model with documents marked 1 in `labels` (`doc_id`, `label`) as positives and all documents as unlabelled.

    `prior` is the fraction of toxic texts in the corpus. By default it is estimated from the distinct labelled texts,
    which is the only use of label 0; pass it explicitly if only toxic texts were labelled. Features are selected from
    the terms in `toxic_sample` using corpus-wide document frequencies; `unlabelled_sample` is used only for gradient
    descent. Duplicate texts count once. Null labels and labels with unknown or null ids are ignored. If there are no
    toxic examples, every score is 0.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("The prior is a share between 0 and 1.")
    index = build_text_index(documents)
    labelled = store(labelled_texts(index, labels), "labelled-texts")
    toxic_keys = [
        row.key for row in sample_texts(labelled.where("label >= 0.5"), toxic_sample)
    ]
    if not toxic_keys:
        return ToxicityModel(np.empty(0, np.int32), np.empty(0), -np.inf)
    unlabelled_keys = [
        row.key
        for row in sample_texts(
            index.select("key", "size").distinct(), unlabelled_sample
        )
    ]
    keys = sorted({*toxic_keys, *unlabelled_keys})
    prior = prior or _estimate_prior(labelled, len(unlabelled_keys))
    counts = collect_terms(documents, keys, count_words)
    is_toxic = np.isin(keys, toxic_keys)
    terms, evidence = _select_discriminative_terms(documents, counts, is_toxic, prior)
    return train(
        counts, is_toxic, np.isin(keys, unlabelled_keys), prior, terms, evidence
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score`, from 0 to 1 and based only on the text, and `predicted`, which is 1 if `score >= threshold`.

    Null and empty texts get the model's minimum score.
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


def count_words(texts: pa.Array) -> TermCounts:
    """Count the occurrences of each hashed word in each text, ignoring case."""
    words = SpanHasher().words(texts_to_bytes(pc.utf8_lower(texts)))
    return TermCounts.of(
        offsets_to_row_indices(words.offsets),
        words.values >> 64 - TERM_BITS,
        len(texts),
    )


def train(
    counts: TermCounts,
    is_toxic: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    terms: np.ndarray,
    evidence: np.ndarray,
) -> ToxicityModel:
    """Minimise the non-negative PU risk under logistic loss with Adam. A text may be both toxic and unlabelled."""
    rows, columns, values = _build_sparse_features(counts, terms)
    shrinkage = evidence / (evidence + HALF_WEIGHT_EVIDENCE)
    values *= shrinkage[columns]
    toxic_weights = prior * is_toxic / is_toxic.sum()
    unlabelled_weights = is_unlabelled / is_unlabelled.sum()

    # The last parameter is the bias. It is capped so that a text with no selected terms never scores above the prior.
    prior_log_odds = np.log(prior / (1 - prior))
    parameters = np.append(np.zeros(len(terms)), prior_log_odds)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        logits = parameters[-1] + np.bincount(
            rows, values * parameters[columns], counts.height
        )
        _, logit_grad = non_negative_risk(logits, toxic_weights, unlabelled_weights)
        gradient = np.append(
            np.bincount(columns, values * logit_grad[rows], len(terms)) + SPARSITY,
            logit_grad.sum(),
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters -= LEARNING_RATE * (1 - step / STEPS) * direction
        parameters = np.append(
            np.maximum(parameters[:-1], 0), min(parameters[-1], prior_log_odds)
        )
    weights = parameters[:-1] * shrinkage
    return ToxicityModel(terms[weights > 0], weights[weights > 0], parameters[-1])


def non_negative_risk(
    logits: np.ndarray, toxic_weights: np.ndarray, unlabelled_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk and its gradient with respect to `logits`. `toxic_weights` sums to the prior.

    A negative estimate of the loss on benign texts indicates overfitting, so it is clipped at zero.
    """
    benign_weights = unlabelled_weights - toxic_weights
    toxic_loss = toxic_weights @ np.logaddexp(0, -logits)
    benign_loss = benign_weights @ np.logaddexp(0, logits)
    logit_grad = (benign_loss > 0) * benign_weights * _sigmoid(
        logits
    ) - toxic_weights * _sigmoid(-logits)
    return toxic_loss + max(benign_loss, 0), logit_grad


def _estimate_prior(labelled: DataFrame, unlabelled_count: int) -> float:
    """Estimate the class prior as the toxic fraction of the labelled texts plus two standard errors.

    An underestimate forces toxic texts to be classified as benign, while the non-negative risk tolerates an
    overestimate.
    """
    toxic_count, total_count = labelled.agg(
        F.count_if(F.col("label") >= 0.5), F.count("*")
    ).first()
    rate = toxic_count / (total_count + 1)
    return min(
        rate + 2 * np.sqrt(rate * (1 - rate) / min(total_count, unlabelled_count)),
        (1 + rate) / 2,
    )


def _select_discriminative_terms(
    documents: DataFrame, counts: TermCounts, is_toxic: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms overrepresented in toxic texts relative to the corpus, with their log-likelihood ratios."""
    terms, observed = np.unique(counts.terms[is_toxic[counts.rows]], return_counts=True)
    frequency, text_count = _document_frequencies(documents, terms)
    expected = (frequency + 1) * is_toxic.sum() / text_count
    evidence = observed * np.log(observed / expected) - (observed - expected)
    is_selected = (prior * observed > max(MIN_TOXIC_SHARE, prior) * expected) & (
        evidence >= MIN_EVIDENCE
    )
    return terms[is_selected], evidence[is_selected]


def _document_frequencies(
    documents: DataFrame, terms: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the number of distinct texts that contain each term, and the total number of distinct texts."""
    vocab = broadcast(documents.sparkSession, terms)
    vocab_size = len(terms)

    def lookup_terms(texts: pa.Array) -> pa.Array:
        counts = count_words(texts)
        indices = np.searchsorted(vocab.value, counts.terms)
        hits = np.flatnonzero(indices < vocab_size)
        hits = hits[vocab.value[indices[hits]] == counts.terms[hits]]
        return to_list_array(
            indices[hits].astype(np.int32),
            np.searchsorted(counts.rows[hits], np.arange(len(texts) + 1)),
        )

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Sum the document frequencies within a partition. The extra last position holds the text count."""
        totals = np.zeros(vocab_size + 1, np.int64)
        for batch in batches:
            totals += np.append(
                np.bincount(
                    batch["positions"].flatten().to_numpy(), minlength=vocab_size
                ),
                len(batch),
            )
        yield pa.record_batch(
            {"position": np.flatnonzero(totals), "total": totals[totals > 0]}
        )

    text = document_text()
    aggregated = (
        documents.select(
            F.xxhash64(text).alias("key"),
            map_texts(lookup_terms, "array<int>", text).alias("positions"),
        )
        .dropDuplicates(["key"])
        .mapInArrow(aggregate_partition, "position long, total long")
        .groupBy("position")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    frequencies = np.zeros(vocab_size + 1, np.int64)
    frequencies[aggregated["position"].to_numpy()] = aggregated["total"].to_numpy()
    return frequencies[:-1], frequencies[-1]


def _build_sparse_features(
    counts: TermCounts, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature matrix in COO format: row indices, indices into `terms` and values.

    Each value is the square root of the term's count per `FREQUENCY_UNIT` words of its text.
    """
    lengths = np.bincount(counts.rows, counts.counts, counts.height)
    hits = np.flatnonzero(np.isin(counts.terms, terms))
    rows = counts.rows[hits]
    values = np.sqrt(
        counts.counts[hits] * FREQUENCY_UNIT / np.maximum(lengths[rows], FREQUENCY_UNIT)
    )
    return rows, np.searchsorted(terms, counts.terms[hits]), values


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
