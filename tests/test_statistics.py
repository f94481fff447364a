"""Test quantiles, histograms, correlations, sketches and sampling."""

import math
import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from busbar.operators.correlation import correlation_matrix
from busbar.operators.keys import sample_rows, shuffle_order
from busbar.queries import cleaning
from tests.support import assert_same_rows, values


def _is_within_rank_tolerance(sorted_values, value, quantile):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    count = len(sorted_values)
    return max(min_rank, math.floor((quantile - 0.01) * count)) <= min(
        max_rank, math.ceil((quantile + 0.01) * count)
    )


def _get_sorted_non_null_values(rows, column):
    return sorted(row[column] for row in rows if row[column] is not None)


def test_approximate_medians_are_zero_for_empty_input(spark, empty_data):
    assert (
        values(
            cleaning.approx_weather_medians(spark, empty_data), "value_count", "median"
        )
        == [(0, 0)] * 8
    )


def test_sampling_is_independent_of_partitioning(spark):
    df = spark.range(1000)
    assert_same_rows(
        sample_rows(df.repartition(3), ["id"], 50, 42), sample_rows(df, ["id"], 50, 42)
    )
    assert_same_rows(
        sample_rows(df, ["id"], 50, 42), df.orderBy(shuffle_order(["id"], 42)).limit(50)
    )
    assert sample_rows(df, ["id"], 5000, 42).count() == 1000
