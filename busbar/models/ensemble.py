"""Batch inference on DataFrames with a saved tree ensemble."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busbar.schemas import Schema

# Each split node takes a few NumPy calls, whose overhead dominates at Spark's default batch size.
SCORED_ROWS = 60_000


class MissingInputsError(LookupError):
    """Raised when the input DataFrame is missing columns required by the model signature."""


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the feature columns into an array of doubles, preserving nulls."""
    return F.expr(
        f"array({', '.join(f'CAST(`{name}` AS DOUBLE)' for name in features)})"
    )


def as_matrix(batch: pa.Array, num_features: int) -> np.ndarray:
    """Convert a batch of `feature_array` values to a matrix with one row per feature and NaN for nulls."""
    return (
        batch.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(batch), num_features)
        .T
    )


def iter_coalesced_matrices(
    batches: Iterable[pa.Array], num_features: int
) -> Iterator[np.ndarray]:
    """Coalesce consecutive batches into feature matrices of at least `SCORED_ROWS` samples. The last may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(np.ascontiguousarray(as_matrix(batch, num_features)))
        row_count += len(batch)
        if row_count >= SCORED_ROWS:
            yield np.hstack(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield np.hstack(buffer)


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """An ensemble of binary trees that predicts a base value plus one leaf value per tree.

    The arrays hold the nodes of all trees. A row goes to the left child if its feature value is at most the threshold,
    or if the value is missing and `missing_left` is set. Both child indices of a leaf point to the leaf itself.
    `signature` holds the input names and types, in order.
    """

    model_uri: str
    model_type: str
    signature: Schema
    base_value: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    children: np.ndarray
    leaf_value: np.ndarray
    cover: np.ndarray

    @property
    def features(self) -> tuple[str, ...]:
        """The input feature names, in signature order."""
        return tuple(self.signature)

    def require_inputs(self, rows: DataFrame) -> None:
        """Raise `MissingInputsError` listing any inputs missing from `rows`. Ignores column order and extra columns."""
        if missing := [name for name in self.signature if name not in rows.columns]:
            raise MissingInputsError(
                f"The model {self.model_uri} needs the absent columns {', '.join(missing)}."
            )

    @classmethod
    def from_saved(cls, record: Mapping[str, Any], signature: Schema) -> "TreeEnsemble":
        """Build an ensemble from a row of the saved models table. The nodes may be in any order."""
        nodes = sorted(record["nodes"], key=lambda node: (node["tree"], node["node"]))
        node_index = {
            (node["tree"], node["node"]): index for index, node in enumerate(nodes)
        }
        feature_index = {None: 0} | {
            name: index for index, name in enumerate(signature)
        }
        children = [
            [
                node_index.get((node["tree"], node[side]), index)
                for side in ("left_node", "right_node")
            ]
            for index, node in enumerate(nodes)
        ]

        def extract_field(field: str, dtype: type) -> np.ndarray:
            return np.array([node[field] or 0 for node in nodes], dtype)

        return cls(
            record["model_uri"],
            record["model_type"],
            dict(signature),
            record["base_value"],
            roots=np.flatnonzero(extract_field("node", int) == 0),
            feature=np.array([feature_index[node["feature"]] for node in nodes], int),
            threshold=extract_field("threshold", float),
            missing_left=extract_field("missing_left", bool),
            children=np.array(children, int).reshape(-1, 2),
            leaf_value=extract_field("leaf_value", float),
            cover=extract_field("cover", float),
        )

    @cached_property
    def forks(self) -> list[list[tuple[int, int, int]]]:
        """Each tree's split nodes as `(node, left, right)` tuples, with children ordered before their parents."""
        children, trees = self.children.tolist(), []
        for root in self.roots.tolist():
            stack, splits = [root], []
            while stack:
                node = stack.pop()
                if children[node] != [node, node]:
                    splits.append((node, *children[node]))
                    stack += set(children[node]) - {node}
            trees.append(splits[::-1])
        return trees

    def _ranked(self, matrix: np.ndarray) -> dict[int, tuple[np.ndarray, int]]:
        """Map each split node to the bin indices of the batch's feature values and of its own threshold.

        A value's bin index is the number of that feature's thresholds below it.
        """
        split_nodes = np.flatnonzero(
            (self.children != np.arange(len(self.children))[:, None]).any(axis=1)
        )
        split_keys = 2 * self.feature[split_nodes] + self.missing_left[split_nodes]
        node_bins = {}
        for key in np.unique(split_keys):
            nodes, values = split_nodes[split_keys == key], matrix[key // 2]
            thresholds, split_bins = np.unique(
                self.threshold[nodes], return_inverse=True
            )
            bins = np.searchsorted(
                thresholds,
                np.where(np.isnan(values), -np.inf if key % 2 else np.inf, values),
            )
            bins = bins.astype(np.min_scalar_type(len(thresholds)))
            node_bins.update(
                (node, (bins, split_bin))
                for node, split_bin in zip(nodes.tolist(), split_bins.tolist())
            )
        return node_bins

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return predictions for a matrix with one row per feature.

        Trees are evaluated bottom-up: each split selects between its children's leaf indices using arithmetic on small
        unsigned integers, which may wrap around. For shallow trees this is much faster than per-row node lookups.
        """
        node_bins = self._ranked(matrix)
        predictions = np.full(matrix.shape[1], self.base_value, float)
        for root, splits in zip(self.roots.tolist(), self.forks):
            dtype, leaf_indices = (
                np.min_scalar_type(max(map(max, splits), default=root) - root),
                {},
            )
            for node, left, right in splits:
                bins, split_bin = node_bins[node]
                left_leaf, right_leaf = (
                    np.asarray(leaf_indices.pop(i, i - root), dtype)
                    for i in (left, right)
                )
                leaf_indices[node] = left_leaf + (bins > split_bin).view(np.uint8) * (
                    right_leaf - left_leaf
                )
            predictions += self.leaf_value[root:].take(leaf_indices.get(root, 0))
        return predictions

    def prediction(self) -> Column:
        """Return a prediction column for a DataFrame that has the model's feature columns."""

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for matrix in iter_coalesced_matrices(batches, len(self.features)):
                yield pa.array(self.predict(matrix))

        return F.arrow_udf(predict_batches, "double")(feature_array(self.features))
