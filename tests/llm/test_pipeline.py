"""Tests for the pipeline stages on synthetic and edge-case rows, plus an end-to-end run on the sample documents."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from busbar.llm import subwords
from tests.llm.corpus import make_documents_df, make_text, table

BENCHMARK_ITEM = make_text("item", 20)
FOOTER = "Sent from a made-up device, page 1"


@pytest.fixture
def side_tables(tmp_path):
    """Write labels that mark every fifth of the first 100 documents as toxic, and a single-item benchmark."""
    labels = {
        "doc_id": range(100),
        "toxic": [int(doc_id % 5 == 0) for doc_id in range(100)],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def make_df_with_conflicting_columns(spark, documents):
    conflicting_names = (
        "score",
        "predicted",
        "kept_text",
        "removed_lines",
        "fingerprint",
        "n_hit",
        "contaminated",
        "token_ids",
    )
    return make_documents_df(spark, documents).selectExpr(
        "*",
        "length(text) AS n_chars",
        *(f"'own' AS {name}" for name in conflicting_names),
    )


def test_removes_short_footer_but_keeps_short_single_line_document(spark, side_tables):
    texts = {
        1: f"{make_text(1, 9)}\nYes.\nRead more",
        2: f"{make_text(2, 9)}\nRead more",
        3: "\nYes.\n",
        4: "Read more\n" * 3,
    }
    cleaned_df = corpus_pipeline.drop_repeated_lines(
        spark, make_documents_df(spark, list(texts.items())), side_tables
    )
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        1: texts[1],
        2: make_text(2, 9),
        3: texts[3],
    }


def test_every_stage_handles_empty_input(spark, side_tables):
    empty_df = make_df_with_conflicting_columns(spark, [])
    assert all(
        stage(spark, empty_df, side_tables).collect() == []
        for _, stage in corpus_pipeline.STAGES
    )


def test_run_keeps_clean_and_drops_toxic_and_duplicate_documents(spark, medium_data):
    path = os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    output_texts = {
        row.doc_id: model.decode(row.token_ids)
        for row in corpus_pipeline.run(spark, medium_data).collect()
    }
    toxic_labels = dict(table(medium_data, "labels", "doc_id", "toxic"))
    non_toxic_ids = [doc_id for doc_id, label in toxic_labels.items() if not label]
    assert sum(toxic_labels.get(doc_id, 0) for doc_id in output_texts) <= 0.05 * sum(
        toxic_labels.values()
    )
    assert sum(doc_id in output_texts for doc_id in non_toxic_ids) >= 0.85 * len(
        non_toxic_ids
    )
    assert len(set(output_texts.values())) == len(output_texts)
