"""Test the forecasts and the anomaly detector for holdout accuracy and data leakage."""

import math
import random
from datetime import timedelta
from statistics import fmean

import pytest
from busbar.queries import modelling
from tests.support import values

DAY = timedelta(days=1)


def mean_absolute_error(rows, actual_col, predicted_col):
    return fmean(abs(row[actual_col] - row[predicted_col]) for row in rows)


def test_green_windows_save_carbon_and_never_overlap_or_adjoin_on_edge_case_data(
    spark, awkward_data
):
    windows = values(
        modelling.green_windows(spark, awkward_data),
        "region",
        "window_start",
        "window_end",
        "saving_pct",
    )
    assert windows and all(saving > 0 for *_, saving in windows)
    assert all(
        prev[0] != curr[0] or prev[2] < curr[1]
        for prev, curr in zip(windows, windows[1:])
    )
