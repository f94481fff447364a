"""Tests for benchmark decontamination against a brute-force n-gram lookup."""

import random
from collections import defaultdict
from itertools import combinations

import duckdb
import pytest

from busbar.llm import decontamination, queries
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    make_text,
    collect_and_check_rows,
    tokenize,
)


def reference_matches(documents, items, window):
    """Map each text to its matched word positions and the sorted ids of the matching benchmark items."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    matches = {}
    for _, text in documents:
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        matches[text] = matched_positions, sorted(
            str(item_id) for item_id in matched_ids - {None}
        )
    return matches


def longest_match_length(text, items, window):
    """Return the length of the longest n-gram shared with an item that spans at least a window or the whole item."""
    padded_text = f" {' '.join(tokenize(text))} "
    lengths = [0]
    for words in filter(None, (tokenize(item) for _, item in items)):
        ngrams = (
            words[start:end] for start, end in combinations(range(len(words) + 1), 2)
        )
        lengths += [
            len(ngram)
            for ngram in ngrams
            if len(ngram) >= min(window, len(words))
            and f" {' '.join(ngram)} " in padded_text
        ]
    return max(lengths)


def run_contamination_marking(spark, documents, items, window=13, **options):
    benchmark_df = make_documents_df(spark, items).withColumnRenamed(
        "doc_id", "item_id"
    )
    rows = make_documents_df(spark, documents).selectExpr("*", "'old' AS n_hit")
    rows = collect_and_check_rows(
        decontamination.find_contamination(rows, benchmark_df, window, **options),
        documents,
    )
    expected = reference_matches(documents, items, window)
    for row in rows:
        words, (matched_positions, item_ids) = tokenize(row.text), expected[row.text]
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(matched_positions),
            item_ids,
        )
        assert row.contaminated == (
            bool(matched_positions) and 20 * len(matched_positions) >= len(words)
        )
        assert tokenize(row.clean_text) == [
            word for i, word in enumerate(words) if i not in matched_positions
        ]
        assert matched_positions or row.clean_text == row.text
        assert row.longest_match == longest_match_length(row.text, items, window)
    return {row.doc_id: row for row in rows}


@pytest.mark.parametrize("automaton_bytes", [10**6, 150])
def test_length_and_coverage_thresholds_with_edge_cases(spark, automaton_bytes):
    item_words = make_text("item", 30).replace("é", "e").split()
    items = [
        (2, " ".join(item_words)),
        (10, " ".join(item_words[5:20])),
        (10, "Short one!"),
    ]
    items += [(None, "nameless"), (3, None), (4, "?")]
    documents = [
        (1, " ".join(item_words[:12])),
        (2, " ".join(item_words[:13]) + " " + make_text(2, 247)),
        (3, " ".join(item_words[:13]) + " " + make_text(3, 248)),
        (4, "Before: " + "--".join(item_words).upper() + ", after"),
        (5, "a short\none, nameless"),
        *make_edge_case_documents(),
    ]
    rows = run_contamination_marking(
        spark, documents, items + items[:1], automaton_bytes=automaton_bytes
    )
    assert [rows[doc_id].contaminated for doc_id in (1, 2, 3)] == [False, True, False]
    assert (rows[4].item_ids, rows[4].longest_match, rows[4].clean_text) == (
        ["10", "2"],
        30,
        "Before: , after",
    )
    assert (rows[5].n_hit, rows[5].item_ids) == (3, ["10"])


@pytest.mark.parametrize("automaton_bytes", [10**6, 300])
def test_small_vocabulary_with_single_or_multiple_automata(spark, automaton_bytes):
    rng = random.Random(7)
    items = [(n, " ".join(rng.choices("abc", k=rng.randint(4, 18)))) for n in range(40)]
    documents = [
        (n, " ".join(rng.choices("aaabbbcccd", k=rng.randint(0, 80))))
        for n in range(200)
    ]
    run_contamination_marking(
        spark, documents, items, window=7, automaton_bytes=automaton_bytes
    )


def test_empty_tables(spark):
    assert run_contamination_marking(spark, [], [(1, "a b")]) == {}
    assert not run_contamination_marking(spark, [(1, "a b"), (2, None)], [])[
        1
    ].contaminated


def test_benchmark_overlap_matches_reference_sql(spark, small_data):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{small_data}/{name}.parquet'"
            )
        expected = connection.sql(queries.BENCHMARK_OVERLAP_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert sorted(
        map(tuple, queries.benchmark_overlap(spark, small_data).collect())
    ) == sorted(expected)
