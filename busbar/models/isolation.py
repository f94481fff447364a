"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate than normal rows.

The forest is a tree ensemble that predicts the mean path length, so it is saved and scored like
any other model.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from busbar.models.ensemble import TreeEnsemble, as_matrix, feature_array
from busbar.operators.keys import sample_rows, shuffle_order
from busbar.schemas import READING_KEY, TREE_NODE, to_ddl


def expected_path_length(num_rows: int) -> float:
    """Return the average number of splits needed to isolate one of `num_rows` normal rows."""
    if num_rows <= 2:
        return float(num_rows == 2)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


@dataclass(frozen=True)
class IsolationForest:
    """A forest of `trees` isolation trees, each fitted on its own uniform subsample of `draw_rows` rows."""

    trees: int = 100
    draw_rows: int = 256
    seed: int = 42

    def grow(
        self, df: DataFrame, features: tuple[str, ...], total_rows: int
    ) -> DataFrame:
        """Fit the forest and return its nodes.

        One shuffled sample pool is partitioned across the trees, and its rows are reused if it is too small.
        """
        total_samples = self.trees * self.draw_rows
        pool_size = min(total_rows, total_samples)
        inputs = df.select(*READING_KEY, feature_array(features).alias("inputs"))
        sample_window = Window.orderBy(
            shuffle_order(READING_KEY, self.seed), *READING_KEY
        )
        subsamples = (
            sample_rows(inputs, READING_KEY, pool_size, self.seed)
            .withColumn("place", F.row_number().over(sample_window) - 1)
            .selectExpr(
                "inputs",
                f"explode(sequence(place, {total_samples - 1}, {pool_size})) AS draw",
            )
            .selectExpr("inputs", f"draw DIV {self.draw_rows} AS tree")
        )
        schema = StructType.fromDDL(to_ddl(TREE_NODE))
        arrow_schema = to_arrow_schema(schema)

        def fit_tree(subsample: pa.Table) -> pa.Table:
            matrix = as_matrix(subsample["inputs"].combine_chunks(), len(features))
            return pa.Table.from_pylist(
                self._tree(subsample["tree"][0].as_py(), matrix, features), arrow_schema
            )

        return subsamples.groupBy("tree").applyInArrow(fit_tree, schema)

    def _tree(
        self, tree_id: int, matrix: np.ndarray, features: tuple[str, ...]
    ) -> list[dict]:
        """Build a tree by splitting at random until rows are isolated or the maximum depth is reached.

        Missing values go to the larger child.
        """
        rng = np.random.default_rng([self.seed, tree_id])
        node_ids, nodes = count(1), []
        stack = [(0, 0, matrix)]
        while stack:
            node_id, depth, samples = stack.pop()
            node = {"tree": tree_id, "node": node_id, "cover": samples.shape[1]}
            mins = np.fmin.reduce(samples, axis=1)
            maxs = np.fmax.reduce(samples, axis=1)
            splittable_features = np.flatnonzero(mins < maxs)
            if depth >= math.log2(self.draw_rows) or len(splittable_features) == 0:
                nodes.append(
                    node
                    | {
                        "leaf_value": (depth + expected_path_length(samples.shape[1]))
                        / self.trees
                    }
                )
                continue
            feature = rng.choice(splittable_features)
            threshold = min(
                rng.uniform(mins[feature], maxs[feature]),
                np.nextafter(maxs[feature], -np.inf),
            )
            below = samples[feature] <= threshold
            above = samples[feature] > threshold
            missing_left = bool(below.sum() >= above.sum())
            left_mask = ~above if missing_left else below
            left, right = next(node_ids), next(node_ids)
            split = {
                "feature": features[feature],
                "threshold": threshold,
                "missing_left": missing_left,
            }
            nodes.append(node | split | {"left_node": left, "right_node": right})
            stack += [
                (left, depth + 1, samples[:, left_mask]),
                (right, depth + 1, samples[:, ~left_mask]),
            ]
        return nodes

    def score(self, model: TreeEnsemble) -> Column:
        """Return the anomaly score: about 0.5 or less for normal rows, and close to 1 for anomalies."""
        return F.pow(
            F.lit(2.0),
            -model.prediction() / max(expected_path_length(self.draw_rows), 1.0),
        )
