"""Tests for the quality and toxicity classifiers, using held-out rows and their mathematical definitions."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from busbar.llm import quality, queries, samples, toxicity
from tests.llm.corpus import make_documents_df, make_text, table

# Nonsense words used as placeholders for insults.
INSULTS = ("zorblat", "quenk", "fribbit")
CLASSIFIER_CASES = {
    "quality": (
        queries.quality_scores,
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2,
    ),
    "toxic": (
        queries.toxicity_scores,
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1,
    ),
}


def make_toxic_text(seed):
    return f"{make_text(seed, 20 + seed % 50)} {INSULTS[seed % 3]}, {make_text(-seed, 9)} {INSULTS[(seed + 1) % 3].upper()}!"


@pytest.mark.parametrize("label, least_recall", [("quality", 0.95), ("toxic", 0.75)])
def test_held_out_recall_and_false_positive_rate(
    spark, medium_data, label, least_recall
):
    query, is_held_out = CLASSIFIER_CASES[label]
    rows = {row.doc_id: row for row in query(spark, medium_data).collect()}
    assert sorted(rows) == sorted(
        doc_id for doc_id, in table(medium_data, "documents", "doc_id")
    )
    for row in rows.values():
        assert 0 <= row.score <= 1 and (row.predicted, row.held_out) == (
            row.score >= 0.7,
            is_held_out(row.doc_id),
        )
    labels = table(medium_data, "labels", "doc_id", label)
    labeled_predictions = [
        (value, rows[doc_id].predicted)
        for doc_id, value in labels
        if is_held_out(doc_id)
    ]
    assert (
        np.mean([predicted for value, predicted in labeled_predictions if value == 1])
        >= least_recall
    )
    assert (
        np.mean([predicted for value, predicted in labeled_predictions if value == 0])
        <= 0.02
    )


@pytest.mark.parametrize("label", CLASSIFIER_CASES)
def test_scores_ignore_held_out_labels_and_extra_columns(
    spark, small_data, tmp_path, label
):
    query, is_held_out = CLASSIFIER_CASES[label]
    labels = table(small_data, "labels", "doc_id", label)
    flipped = [
        {"doc_id": doc_id, label: value ^ is_held_out(doc_id)}
        for doc_id, value in labels
    ]
    reordered = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in table(small_data, "documents", "doc_id", "text")[::-1]
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    pq.write_table(pa.Table.from_pylist(reordered), tmp_path / "documents.parquet")
    before, after = (
        dict(query(spark, str(data_dir)).select("doc_id", "score").collect())
        for data_dir in (small_data, tmp_path)
    )
    assert after == pytest.approx(before, abs=1e-8)


def test_sample_respects_row_and_byte_limits(spark):
    text_index = samples.build_text_index(
        make_documents_df(spark, [(n, f"{n:0100}") for n in range(50)])
    )
    row_limited, byte_limited = (
        samples.sample_texts(text_index, samples.SampleSize(*size))
        for size in ((20, 10**6), (20, 500))
    )
    assert (len(row_limited), len(byte_limited)) == (20, 5) and set(byte_limited) < set(
        row_limited
    )


@pytest.mark.parametrize("confidence", [0.5, 30])
def test_risk_is_non_negative_and_gradient_matches_finite_differences(confidence):
    weights = np.array([0.2, 0.2, 0, 0, 0, 0]), np.array([0, 0, 0.25, 0.25, 0.25, 0.25])
    margins = confidence * np.array([1, 0.1, -1, -1, 0.05, -1])
    risk, gradient = toxicity.non_negative_risk(margins, *weights)
    perturbed_risks = [
        toxicity.non_negative_risk(margins + 1e-6 * direction, *weights)[0]
        for direction in np.eye(6)
    ]
    assert risk > 0 and gradient == pytest.approx(
        (np.array(perturbed_risks) - risk) / 1e-6, abs=1e-5
    )
