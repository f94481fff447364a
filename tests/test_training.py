"""Test data splitting, training, tuning and tracking for the demand model."""

import random
from dataclasses import replace

import pandas as pd
import pytest
from busbar.queries import modelling
from tests.support import run_reference_query, to_records, values


def test_shuffled_split_matches_chronological_split_sizes(spark, awkward_data):
    shuffled = to_records(modelling.shuffled_split(spark, awkward_data))
    chronological = run_reference_query(awkward_data, "chronological_split")
    for columns in (("position", "split", "fold"), ("timestamp", "region")):
        assert values(shuffled, *columns) == values(chronological, *columns)
