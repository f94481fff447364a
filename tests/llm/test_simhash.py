"""Tests for SimHash fingerprints, the trie self-join and near-duplicate clustering against all-pairs references."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from busbar.llm import queries, simhash
from tests.llm.corpus import (
    ascii_lower,
    connected_components,
    make_documents_df,
    make_edge_case_documents,
    make_text,
    collect_and_check_rows,
    table,
)


def reference_simhash(text):
    words = ascii_lower(text).encode().split()
    shingles = [
        b" ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def are_close(a, b, distance=4):
    return ((a ^ b) % 2**64).bit_count() <= distance


def reference_components(documents):
    """Map each text to its fingerprint and the minimum document id in its connected component."""
    fingerprints = {text: reference_simhash(text) for _, text in documents}
    components = connected_components(fingerprints.values(), are_close)
    return {
        text: (
            fp,
            min(
                (
                    doc_id
                    for doc_id, other in documents
                    if doc_id is not None and fingerprints[other] in components[fp]
                ),
                default=None,
            ),
        )
        for text, fp in fingerprints.items()
    }


def make_clustered_fingerprints(seed, count):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(4)] + [0, 2**64 - 1]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for _ in range(count)
    )
    return sorted({rng.choice(centres) ^ mask for mask in flip_masks})


def make_near_duplicates():
    base_words = make_text("base", 900).split()
    near_duplicates = [
        (n, " ".join(base_words[2 * n : 800 + 2 * n])) for n in range(1, 30)
    ]
    return [
        *near_duplicates,
        (30, "One two"),
        (31, "ONE\t\ntwo "),
        (32, "one two three four"),
        *make_edge_case_documents(),
    ]


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_trie_self_join_emits_each_pair_within_distance_once(distance):
    tries = [
        make_clustered_fingerprints(1, 400),
        [5],
        make_clustered_fingerprints(2, 200),
    ]
    leaves = sum(tries, [])
    offsets = np.cumsum([0, *map(len, tries)])
    pair_batches = simhash.trie_self_join(
        np.array(leaves, np.uint64), offsets, distance
    )
    actual = [
        pair
        for left, right in pair_batches
        for pair in zip(left.tolist(), right.tolist())
    ]
    candidate_pairs = (
        pair
        for start, end in zip(offsets, offsets[1:])
        for pair in combinations(range(start, end), 2)
    )
    assert sorted(actual) == [
        (a, b) for a, b in candidate_pairs if are_close(leaves[a], leaves[b], distance)
    ]


def test_fingerprints_and_components_match_reference_with_edge_cases(spark):
    documents = make_near_duplicates()
    expected = reference_components(documents)
    assert len({expected[text] for _, text in documents if expected[text][1] == 1}) > 3
    assert (
        expected[None] == expected[""] == (0, 9001)
        and expected[make_text("no id", 90)][1] is None
    )
    result_df = simhash.find_near_duplicates(
        make_documents_df(spark, documents).selectExpr("*", "'old' AS fingerprint")
    )
    for row in collect_and_check_rows(result_df, documents):
        assert (row.fingerprint % 2**64, row.component_id) == expected[row.text]


def test_keeps_exactly_one_row_per_component(spark):
    documents = (
        make_near_duplicates() + [(None, "one two")] + [(40, make_text("hot", 20))] * 50
    )
    expected = reference_components(documents)
    components = connected_components((fp for fp, _ in expected.values()), are_close)
    df = make_documents_df(spark, documents)
    deduplicated = simhash.drop_near_duplicates(df)
    assert deduplicated.columns == df.columns
    deduplicated = deduplicated.collect()
    assert (
        len(deduplicated)
        == len({components[expected[row.text][0]] for row in deduplicated})
        == len(set(components.values()))
    )
    assert all(row.doc_id == expected[row.text][1] for row in deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_simhash_components_query_matches_reference(spark, small_data):
    documents = table(small_data, "documents", "doc_id", "text")
    expected = reference_components(documents)
    actual = sorted(map(tuple, queries.simhash_components(spark, small_data).collect()))
    assert actual == [
        (doc_id, f"{expected[text][0]:016x}", expected[text][1])
        for doc_id, text in sorted(documents)
    ]
