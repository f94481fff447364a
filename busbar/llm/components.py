"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busbar.runtime import materialize

EDGE_SCHEMA = "a long, b long"


def spanning_edges(
    nodes: np.ndarray, index_pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Reduce pairs of indices into `nodes` to the edges of a forest with the same connectivity, using union-find.

    Tasks apply this to the pairs they find, so they never emit every pair in a dense cluster.
    """
    roots = np.arange(len(nodes))
    for left, right in index_pairs:
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    is_non_root = nodes != nodes[roots]
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for each non-root node in the edges (`a`, `b`); a root is its component's smallest node.

    Each iteration sets every node's parent (`hook`) to its smallest neighbour, shortcuts to that node's parent, and
    rewires all other edges to the parents of their endpoints (Liu and Tarjan, "Simple concurrent labeling algorithms
    for connected components"). Path lengths halve and the edge count never grows. High-degree nodes only go through
    partial aggregations and joins of materialized tables, whose skewed partitions adaptive query execution splits.
    """
    edges = materialize(
        input_edges.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("hook")))
        rewired_edges = (
            edges.join(parents, "node")
            .join(parents.toDF("root", "root_hook"), "root", "left")
            .selectExpr(
                "if(root = hook, node, hook) AS a",
                "coalesce(root_hook, root) AS b",
                "root != hook OR root_hook IS NOT NULL AS changed",
            )
        )
        edges = materialize(
            rewired_edges.where("a != b")
            .groupBy(
                F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
            )
            .agg(F.max("changed").alias("changed"))
        )
        if edges.where("changed").isEmpty():
            return edges.drop("changed")
