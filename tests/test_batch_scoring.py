"""Tests for coalescing Spark's Arrow batches before scoring."""

import random

import pyarrow as pa

from busbar.models import ensemble as scoring


def test_coalesces_batches_in_order_up_to_row_limit(monkeypatch):
    monkeypatch.setattr(scoring, "SCORED_ROWS", 2)
    batches = [pa.array([[float(row), -1.0]]) for row in range(5)]
    assert [
        matrix[0].tolist() for matrix in scoring.iter_coalesced_matrices(batches, 2)
    ] == [[0, 1], [2, 3], [4]]
