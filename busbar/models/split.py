"""Splitting rows into training folds and a test set."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from busbar.operators.keys import shuffle_order
from busbar.operators.ordering import TotalOrder

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"

_TIME_ORDER = ("timestamp", "region")


@dataclass(frozen=True)
class TrainTestSplit:
    """Assigns the first `train_share` of the rows to `folds` contiguous training folds and the rest to the test set.

    Rows are ordered by timestamp and then region, or shuffled deterministically if `shuffle_seed` is set.
    """

    train_share: float = 0.8
    folds: int = 3
    shuffle_seed: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.train_share <= 1 or self.folds < 1:
            raise ValueError(
                "A split needs a training share from 0 to 1 and at least one fold."
            )

    def block_starts(self, num_rows: int) -> list[int]:
        """Return the 1-based start position of each fold, then of the test set. Earlier folds get the remainder."""
        fold_size, remainder = divmod(
            math.floor(num_rows * Fraction(str(self.train_share))), self.folds
        )
        return list(
            accumulate(
                (fold_size + (fold < remainder) for fold in range(self.folds)),
                initial=1,
            )
        )

    def positions(self, df: DataFrame) -> DataFrame:
        """Return each row's `timestamp` and `region` with its `position`, `split` and `fold`."""
        order = self._order(df)
        block_expr = " + ".join(
            f"INT(position >= {start})" for start in self.block_starts(order.size)
        )
        return self._labelled(
            order.numbered().selectExpr(
                *_TIME_ORDER, "position", f"{block_expr} AS _block"
            )
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add `split` and `fold` columns. `df` is scanned twice, but only its key columns are shuffled."""
        order = self._order(df)
        boundaries = order.cuts_at(self.block_starts(order.size))
        return self._labelled(
            boundaries.count_passed(self._with_sort_key(df), "_block")
        )

    def _with_sort_key(self, df: DataFrame) -> DataFrame:
        if self.shuffle_seed is None:
            return df
        return df.select(
            shuffle_order(_TIME_ORDER, self.shuffle_seed).alias("_shuffle"), "*"
        )

    def _order(self, df: DataFrame) -> TotalOrder:
        keys = self._with_sort_key(df.select(*_TIME_ORDER))
        return TotalOrder.of(keys, keys.columns)

    def _labelled(self, df: DataFrame) -> DataFrame:
        is_train = f"_block <= {self.folds}"
        label_exprs = (
            f"IF({is_train}, 'train', 'test') AS split",
            f"IF({is_train}, _block, NULL) AS fold",
        )
        return df.selectExpr("*", *label_exprs).drop("_block", "_shuffle")
