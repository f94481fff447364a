"""Tests for banded edit distance, the edit-distance join and line deduplication against a recursive all-pairs reference."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from busbar.llm import lines, queries
from busbar.llm.arrays import texts_to_code_points
from busbar.llm.edit_distance import within_edit_distance
from tests.llm.corpus import (
    connected_components,
    make_documents_df,
    make_edge_case_documents,
    make_text,
    collect_and_check_rows,
    table,
)


def is_within_edit_distance(a, b, max_edits=2):
    if abs(len(a) - len(b)) > max_edits:
        return False
    prefix_length = len(os.path.commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    suffix_pairs = ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    return (
        not a
        or not b
        or max_edits > 0
        and any(is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs)
    )


def apply_random_edits(rng, text, num_edits, alphabet="abé🙂"):
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice([*alphabet, ""])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def reference_removed_lines(documents):
    """Return the line numbers to remove from each distinct document."""
    sorted_docs = sorted(set(documents), key=lambda doc: (doc[0] is None, doc[0] or 0))
    lines_by_doc = {doc: (doc[1] or "").split("\n") for doc in sorted_docs}
    long_lines = (
        line
        for doc_lines in lines_by_doc.values()
        for line in doc_lines
        if len(line.strip(" ")) >= 20
    )
    # Pigeonhole filter: two edits leave one of three segments intact, so most pairs skip the recursion.
    clusters = connected_components(
        long_lines,
        lambda a, b: (a[:6] in b or a[6:12] in b or a[12:18] in b)
        and is_within_edit_distance(a, b),
    )
    clusters |= {
        line: line
        for doc_lines in lines_by_doc.values()
        for line in doc_lines
        if line.strip() and line not in clusters
    }
    seen = set()
    removed = {doc: [] for doc in sorted_docs}
    for doc, doc_lines in lines_by_doc.items():
        for line_number, line in enumerate(doc_lines):
            if clusters.get(line) in seen:
                removed[doc].append(line_number)
            elif line in clusters:
                seen.add(clusters[line])
    return removed


def remove_lines(text, line_numbers):
    return text and "\n".join(
        line
        for line_number, line in enumerate(text.split("\n"))
        if line_number not in line_numbers
    )


@pytest.mark.parametrize("edits", [0, 1, 2, 5])
def test_banded_edit_distance_matches_reference(edits):
    rng = random.Random(edits)
    originals = [
        "".join(rng.choices("abé", k=rng.choice([0, 1, 3, 9, 40, 150])))
        for _ in range(1500)
    ]
    edited = [
        apply_random_edits(rng, text, rng.randint(0, 2 * edits + 2))
        for text in originals
    ]
    indices = np.arange(len(originals))
    actual = within_edit_distance(
        texts_to_code_points(pa.array(originals + edited)),
        indices,
        indices + len(indices),
        edits,
    )
    assert actual.tolist() == [
        is_within_edit_distance(a, b, edits) for a, b in zip(originals, edited)
    ]
    assert 0.1 < actual.mean() < 0.9


def test_keeps_first_line_per_cluster_with_edge_cases(spark):
    long_line = make_text("one line", 20_000)
    documents = [
        (3, "Last updated on 2024-01-05\nYes.\n\nown words of the third"),
        (1, "Yes.\nLast updated on 2024-01-17\nLast updated on 2024-01-17\n"),
        (2, "Last updated on 2023-09-05\nLast updated on 1999-12-31"),
        (None, "own words of the third"),
        (4, long_line),
        (5, long_line[:100] + "#" + long_line[100:2_000] + long_line[2_001:]),
        *make_edge_case_documents(),
    ]
    expected = reference_removed_lines(documents)
    cleaned_df = lines.remove_repeated_lines(
        make_documents_df(spark, documents).selectExpr("*", "'old' AS kept_text")
    )
    rows = {
        (row.doc_id, row.text): row
        for row in collect_and_check_rows(cleaned_df, documents)
    }
    for document, row in rows.items():
        assert [line.number for line in row.removed_lines] == expected[document]
        assert row.kept_text == remove_lines(row.text, expected[document])
    removed = [
        [tuple(line) for line in rows[document].removed_lines]
        for document in documents[:6]
    ]
    assert removed == [
        [(0, 1, 1), (1, 1, 0)],
        [(2, 1, 1)],
        [(0, 1, 1)],
        [(0, 3, 3)],
        [],
        [(0, 4, 0)],
    ]


def test_deduplicates_short_lines_by_exact_match_and_keeps_blank_lines(spark):
    documents = [
        (1, "Read more\n\n\r\n \t\nx\nnineteen characters"),
        (2, "Read more\nRead mode\n\n\r\n \t\nx\ny\ny\nnineteen characters!"),
    ]
    rows = {
        row.doc_id: row
        for row in collect_and_check_rows(
            lines.remove_repeated_lines(make_documents_df(spark, documents)), documents
        )
    }
    assert (rows[1].kept_text, rows[2].kept_text) == (
        documents[0][1],
        "Read mode\n\n\r\n \t\ny\nnineteen characters!",
    )
    assert [tuple(line) for line in rows[2].removed_lines] == [
        (0, 1, 0),
        (5, 1, 4),
        (7, 2, 6),
    ]


def test_empty_input_returns_no_rows(spark):
    assert lines.remove_repeated_lines(make_documents_df(spark, [])).count() == 0


def test_repeated_lines_query_matches_reference(spark, small_data):
    expected = [
        (
            doc_id,
            text.count("\n") + 1,
            len(line_numbers),
            hashlib.sha256(remove_lines(text, line_numbers).encode()).hexdigest(),
        )
        for (doc_id, text), line_numbers in reference_removed_lines(
            table(small_data, "documents", "doc_id", "text")
        ).items()
    ]
    assert (
        sorted(
            map(
                tuple,
                queries.repeated_lines(spark, small_data)
                .drop("removed_lines")
                .collect(),
            )
        )
        == expected
    )
