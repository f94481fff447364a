"""Test the bronze job against a plain Python reference that applies ingestion runs sequentially."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from busbar.plans import extracts
from busbar.queries import ingestion
from busbar.sources.feeds import ALL_FEEDS, DEMAND, LOAD
from busbar.sources.inputs import InputTables
from busbar.storage.warehouse import QUARANTINE
from tests import brute_force
from tests.support import assert_same_rows, read_input, values


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
def test_ingestion_report_matches_stored_rows(spark, request, data):
    input_dir = request.getfixturevalue(data)
    expected = []
    for feed in ALL_FEEDS:
        inserted, rejected = brute_force.ingest(input_dir, feed)
        stored = read_input(input_dir, feed.table.full_name) + inserted
        timestamps = [row["timestamp"] for row in stored if row["timestamp"]]
        expected.append(
            {
                "table_name": feed.table.full_name,
                "total_rows": len(stored),
                "inserted_rows": len(inserted),
            }
            | {
                "earliest": min(timestamps, default=None),
                "latest": max(timestamps, default=None),
            }
            | {"rejected_payloads": len(rejected)}
        )
    assert_same_rows(ingestion.bronze_ingestion(spark, input_dir), expected)


def test_european_load_can_be_excluded(spark, empty_data):
    report_df = ingestion.bronze_ingestion(spark, empty_data, european_load=False)
    assert values(report_df, "table_name") == [
        "bronze_demand",
        "bronze_generation",
        "bronze_weather",
    ]


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_european_load_is_merged_into_its_history(spark, request, data):
    input_dir = request.getfixturevalue(data)
    stored = read_input(input_dir, "bronze_load")
    history = [
        row | {"load_mw": None} if str(row["load_mw"]) == "nan" else row
        for row in stored
    ]
    assert_same_rows(
        ingestion.ingest_load(spark, input_dir),
        history + brute_force.ingest(input_dir, LOAD)[0],
    )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_ignored_revisions_compare_first_and_latest_landed_load_per_key(
    spark, request, data
):
    input_dir = request.getfixturevalue(data)
    changes_by_series = defaultdict(list)
    for feed in ALL_FEEDS:
        for key, loads in brute_force.group_values_by_load(input_dir, feed).items():
            first, last = min(loads), max(loads)
            if last > first and last[0] and loads[last]:
                change = (
                    abs(min(loads[last]) - min(loads[first])) if loads[first] else None
                )
                changes_by_series[feed.table.full_name, key[0]].append(change)

    expected = []
    for (table, series), changes in changes_by_series.items():
        revisions = [change for change in changes if change]
        expected.append(
            {
                "table_name": table,
                "series": series,
                "resent_keys": len(changes),
                "revised_keys": len(revisions),
            }
            | {
                "fillable_keys": changes.count(None),
                "max_abs_change": max(revisions, default=None),
            }
            | {
                "mean_abs_change": (
                    sum(revisions) / len(revisions) if revisions else None
                )
            }
        )
    assert any(row["revised_keys"] for row in expected)
    assert_same_rows(ingestion.ignored_revisions(spark, input_dir), expected)


def test_export_preserves_row_order_across_files_sorted_by_name(
    spark, awkward_data, warehouse, tiny_pieces
):
    exported_df = extracts.export_load(
        warehouse, InputTables(spark, awkward_data).read("bronze_load")
    )
    positions_per_file = [
        pq.read_table(file)["position"].to_pylist()
        for file in sorted(exported_df.inputFiles())
    ]
    assert sum(positions_per_file, []) == list(range(1, 301))
    assert (
        max(map(len, positions_per_file))
        <= 300 // spark.sparkContext.defaultParallelism + 1
    )
