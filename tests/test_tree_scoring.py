"""Test batch scoring with saved trees against row-by-row tree traversal."""

import math
import random
import tracemalloc

import numpy as np

from busbar.models.ensemble import TreeEnsemble

SIGNATURE = {f"input_{index}": "double" for index in range(30)}


def generate_random_tree(rng, tree_id, num_splits):
    """Return the nodes of a randomly shaped tree, keyed by node ID. Non-root IDs are assigned in random order."""
    defaults = dict.fromkeys(
        (
            "feature",
            "threshold",
            "left_node",
            "right_node",
            "missing_left",
            "leaf_value",
            "cover",
        )
    )
    node_ids, leaves, nodes = (
        rng.sample(range(1, 2 * num_splits + 1), 2 * num_splits),
        [0],
        {},
    )
    for left, right in zip(node_ids[::2], node_ids[1::2]):
        split = {
            "feature": rng.choice(list(SIGNATURE)),
            "threshold": rng.choice([-math.inf, 0, 1, 2, math.inf]),
        }
        branches = {
            "left_node": left,
            "right_node": right,
            "missing_left": rng.random() < 0.5,
        }
        nodes[leaves.pop(rng.randrange(len(leaves)))] = split | branches
        leaves += [left, right]
    nodes |= {leaf: {"leaf_value": rng.randrange(1000)} for leaf in leaves}
    return {
        node_id: defaults | node | {"tree": tree_id, "node": node_id}
        for node_id, node in nodes.items()
    }


def build_ensemble(trees):
    nodes = [node for tree in trees for node in tree.values()]
    return TreeEnsemble.from_saved(
        {"model_uri": "u", "model_type": "t", "base_value": 0.5, "nodes": nodes},
        SIGNATURE,
    )


def score_tree(tree, row):
    node = tree[0]
    while node["feature"]:
        value = row[node["feature"]]
        if math.isnan(value):
            value = -math.inf if node["missing_left"] else math.inf
        node = tree[node["right_node" if value > node["threshold"] else "left_node"]]
    return node["leaf_value"]


def test_batch_predictions_match_row_by_row_traversal_for_random_trees():
    rng = random.Random(1)
    trees = [
        generate_random_tree(rng, tree_id, num_splits)
        for tree_id, num_splits in enumerate((0, 1, 15, 127, 128, 400))
    ]
    matrix = np.random.default_rng(1).choice(
        [math.nan, -math.inf, 0, 0.5, 1, 2, 3, math.inf], size=(30, 300)
    )
    expected = [
        0.5 + sum(score_tree(tree, dict(zip(SIGNATURE, row))) for tree in trees)
        for row in matrix.T
    ]
    assert build_ensemble(trees).predict(matrix).tolist() == expected


def test_scoring_peak_memory_is_below_input_size():
    model = build_ensemble([generate_random_tree(random.Random(2), 0, 15)])
    matrix = np.zeros((30, 50_000))
    tracemalloc.start()
    model.predict(matrix)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < matrix.nbytes
