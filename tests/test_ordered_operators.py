"""Test window functions, row positions and running totals over chunked data."""

import random
import statistics
from datetime import date
from itertools import accumulate

import pytest
from busbar.operators.ordering import TotalOrder
from busbar.operators.pieces import Cuts, compute_chunk_size_if_skewed
from busbar.operators.trailing import TrailingWindow, with_lags
from tests.support import values

TIME_SERIES_SCHEMA = "region string, timestamp timestamp_ntz, x double"


@pytest.mark.parametrize("cut_count", [0, 1, 2, 7, 8])
def test_counts_chunk_boundaries_at_or_before_each_row(spark, cut_count):
    boundaries = Cuts.gather(spark.range(cut_count).selectExpr("id * 2 AS id"))
    counts_df = boundaries.count_passed(spark.range(-1, 20), "passed")
    expected = [
        (key, sum(2 * index <= key for index in range(cut_count)))
        for key in range(-1, 20)
    ]
    assert values(counts_df, "id", "passed") == expected


def test_groups_without_skew_are_not_chunked(spark, tiny_pieces):
    df = spark.range(100_000).selectExpr("id % 1000 AS region", "id")
    assert compute_chunk_size_if_skewed(df, ["region"]) is None


def test_burst_within_hot_key_is_split_across_window_partitions(spark):
    microseconds = "IF(id % 3 = 0, id, id * 3600000000)"
    df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 'hot', STRING(id % 100)) AS region",
        f"TIMESTAMP_NTZ '2024-01-01' + {microseconds} * INTERVAL '0.000001' SECOND AS timestamp",
    )

    def add_row_number_and_lag(input_df, window):
        numbered_df = input_df.selectExpr("*", f"row_number() OVER ({window}) AS place")
        return with_lags(numbered_df, window, {"lag": ("timestamp", 168)})

    chunked_df = TrailingWindow.over(df, lookback=168).apply(df, add_row_number_and_lag)
    unchunked_df = add_row_number_and_lag(df, "PARTITION BY region ORDER BY timestamp")
    row_count, max_row_number = chunked_df.selectExpr("count(*)", "max(place)").first()
    assert row_count == 300_000
    assert max_row_number < 25_000
    assert unchunked_df.drop("place").exceptAll(chunked_df.drop("place")).isEmpty()


def test_positions_equal_cumulative_weights(spark, tiny_pieces):
    order = TotalOrder.of(
        spark.range(500).selectExpr("id", "id % 3 + 1 AS copies"),
        ["id"],
        weight="copies",
    )
    positions = list(accumulate(key % 3 + 1 for key in range(500)))
    assert order.size == positions[-1]
    assert values(order.numbered(), "id", "position") == list(enumerate(positions))
