"""Tests for BPE-dropout using the SentencePiece library, a reference implementation and exact round trips."""

import os

import numpy as np
import pytest
import sentencepiece

from busbar.llm import queries, subwords
from busbar.llm.arrays import GOLDEN_RATIO, mix64
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    make_text,
    collect_and_check_rows,
    table,
)

EDGE_CASE_TEXTS = [
    " ",
    "  two  spaces ",
    " " * 300,
    "a" * 500,
    "=-" * 200,
    "<s>x</s>\r\n});\r",
    "ﬁ Ａ \U0010ffff",
    "the" * 90,
]


@pytest.fixture(scope="module")
def model():
    path = os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL_FILE)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def reference_bpe_dropout(model, text, doc_seed, dropout):
    """Encode a text by repeatedly applying its highest-scoring merge that is not dropped, until none remain."""
    symbols = list(enumerate((" " + text).replace(" ", subwords.SPACE_MARK)))
    while True:
        candidates = []
        for index, ((position, left), (_, right)) in enumerate(
            zip(symbols, symbols[1:])
        ):
            piece_id = model.piece_to_id(left + right)
            random_value = (
                mix64(
                    np.array(
                        [((doc_seed + position) * GOLDEN_RATIO + piece_id) % 2**64],
                        np.uint64,
                    )
                ).item()
                / 2**64
            )
            if not model.is_unknown(piece_id) and random_value >= dropout:
                candidates.append(
                    (-model.get_score(piece_id), index, position, left + right)
                )
        if not candidates:
            return [model.piece_to_id(symbol) for _, symbol in symbols]
        _, index, position, merged = min(candidates)
        symbols[index : index + 2] = [(position, merged)]


def test_token_ids_match_sentencepiece_without_dropout(spark, model, small_data):
    documents = [
        *table(small_data, "documents", "doc_id", "text"),
        *enumerate(EDGE_CASE_TEXTS),
        *make_edge_case_documents(),
    ]
    encoded_df = subwords.encode(
        make_documents_df(spark, documents).selectExpr("*", "'old' AS token_ids"),
        dropout=0,
    )
    for row in collect_and_check_rows(encoded_df, documents):
        assert row.token_ids == model.encode(row.text or "")


def test_dropout_matches_reference(spark, model):
    documents = [
        *((n, make_text(n, 15) + " international") for n in range(20)),
        (20, "a" * 90),
        (21, " " * 70),
    ]
    encoded_df = subwords.encode(
        make_documents_df(spark, documents), dropout=0.3, seed=7
    )
    for row in encoded_df.selectExpr(
        "*", "xxhash64(7, doc_id) AS drawn_with"
    ).collect():
        assert row.token_ids == reference_bpe_dropout(
            model, row.text, row.drawn_with, 0.3
        )


@pytest.mark.parametrize("dropout", [0.1, 1.0])
def test_encode_decode_round_trip(spark, model, dropout):
    documents = [
        *enumerate([*EDGE_CASE_TEXTS, f"{subwords.SPACE_MARK}a {subwords.SPACE_MARK}"]),
        *make_edge_case_documents(),
    ]
    for row in collect_and_check_rows(
        subwords.decode(
            subwords.encode(make_documents_df(spark, documents), dropout=dropout)
        ),
        documents,
    ):
        assert row.round_trip and row.decoded_text == model.decode(row.token_ids) == (
            row.text or ""
        )


def test_segmentation_depends_on_seed_and_doc_id_but_not_partitioning(spark, model):
    text = "the quick brown fox jumps over the lazy dog " * 20
    documents = [(n, text) for n in range(10)]

    def collect_segmentations(seed, num_partitions):
        encoded_df = subwords.encode(
            make_documents_df(spark, documents, num_partitions), seed=seed
        )
        return [tuple(row.token_ids) for row in encoded_df.orderBy("doc_id").collect()]

    baseline = collect_segmentations(1, 1)
    assert baseline == collect_segmentations(1, 4)
    assert len({*baseline, *collect_segmentations(2, 1)}) == 20
    assert all(
        len(model.encode(text)) < len(tokens) < len(text) / 2 for tokens in baseline
    )


def test_decode_skips_special_and_invalid_ids_and_replaces_invalid_utf8(spark, model):
    word_ids = model.encode("word")
    lead_byte_id = model.piece_to_id("<0xC3>")
    cases = [
        (None, ""),
        ([], ""),
        ([1, *word_ids, None, -5, 10**6, 0, 2], "word"),
        ([*word_ids, lead_byte_id], "word�"),
    ]
    decoded_df = subwords.decode(
        spark.createDataFrame(cases, "token_ids array<int>, wanted string")
    )
    assert all(row.decoded_text == row.wanted for row in decoded_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert (
        subwords.decode(subwords.encode(make_documents_df(spark, []))).collect() == []
    )


def test_subword_tokens_query_round_trips_sample_documents(spark, model, small_data):
    rows = queries.subword_tokens(spark, small_data).collect()
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)
    decoded = [(row.doc_id, model.decode(row.token_ids)) for row in rows]
    assert sorted(decoded) == sorted(table(small_data, "documents", "doc_id", "text"))
