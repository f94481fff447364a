"""Test physical plan properties that determine query performance on large tables."""

import re

import pytest

from busbar.operators import pieces
from busbar.operators.correlation import correlation_matrix
from busbar.plans import extracts, silver
from busbar.queries import common, ingestion, scoring
from busbar.storage.warehouse import BRONZE_DEMAND
from tests.support import get_executed_plan, values

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.mark.parametrize(
    "query",
    [
        common.gold_rows,
        ingestion.parse_generation_payloads,
        ingestion.stitch_weather,
        scoring.coerce_requests,
    ],
)
def test_execution_stays_distributed_and_in_jvm(spark, small_data, query):
    assert not re.search(
        "Python|Arrow|SinglePartition|Cartesian|Broadcast",
        get_executed_plan(query(spark, small_data)),
    )


def test_deduplication_partially_aggregates_before_single_shuffle(spark, small_data):
    plan = get_executed_plan(
        silver.clean_generation(common.read(spark, small_data, "bronze_generation"))
    )
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_min")


def test_feature_windows_share_one_shuffle(spark, small_data):
    assert (
        get_executed_plan(common.load_gold_demand(spark, small_data)).count("Exchange")
        == 2
    )


def test_payloads_are_parsed_once(spark, small_data):
    assert (
        get_executed_plan(ingestion.stitch_weather(spark, small_data)).count(
            "regexp_replace"
        )
        == 1
    )
    assert (
        get_executed_plan(ingestion.parse_load_payloads(spark, small_data)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data):
    window = extracts.LookbackWindow(ingestion.DEFAULT_LOOKBACK.as_of)
    recent_df = window.select(
        "bronze_load", common.read(spark, small_data, "bronze_load")
    )
    assert "GreaterThanOrEqual(timestamp" in get_executed_plan(recent_df)
    assert "EqualTo(region,CAL)" in get_executed_plan(
        ingestion.requested_demand_records(spark, small_data, ["CAL"])
    )
    assert "payload:" not in get_executed_plan(
        ingestion.resolve_weather_locations(spark, small_data)
    )


@pytest.mark.parametrize("query", [common.gold_rows])
def test_generated_methods_stay_below_jit_size_limit(
    spark, small_data, tiny_pieces, capsys, query
):
    df = query(spark, small_data)
    df.collect()
    df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_METHOD_SIZE_LIMIT
    )


def test_model_dataset_scan_reads_only_selected_columns(spark, small_data):
    keys_df = common.load_model_dataset(spark, small_data).select("timestamp", "region")
    assert (
        "ReadSchema: struct<timestamp:timestamp_ntz,region:string>"
        in get_executed_plan(keys_df)
    )


def test_correlation_matrix_does_not_explode_input_rows(spark):
    plan = get_executed_plan(
        correlation_matrix(spark.range(9).selectExpr("id AS a", "-id AS b"), ["a", "b"])
    )
    assert "Generate" not in plan[plan.index("MapInArrow") :]


def test_window_task_size_is_bounded_regardless_of_session_partition_count(spark):
    assert (
        pieces.compute_chunk_size(spark, 10**10) * pieces.CHUNKS_PER_TASK
        == pieces.LARGE_GROUP_ROWS
    )
    assert re.search(
        r"hashpartitioning\(id#\d+L, 2500\)",
        get_executed_plan(pieces.repartition_for_chunks(spark.range(9), 10_000, "id")),
    )
