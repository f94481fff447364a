"""Test that streams match batch results given out-of-order micro-batches, a failure and a restart."""

import random
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from busbar import streaming
from busbar.queries import streams
from busbar.queries.common import saved_models
from busbar.schemas import BRONZE_DEMAND, SAVED_MODELS
from busbar.sources.feeds import ALL_FEEDS, DEMAND, GENERATION
from busbar.sources.inputs import InputTables
from busbar.storage.tables import AppendOnlyTable, RewritableTable
from busbar.storage.warehouse import QUARANTINE, SILVER_DEMAND, SPIKE_ALERTS
from tests import brute_force
from tests.support import (
    append_input_file,
    assert_same_rows,
    run_reference_query,
    read_input,
    to_records,
    values,
)


@pytest.fixture
def replay(spark, awkward_data, tmp_path, monkeypatch):
    """Replay a table as three overlapping, shuffled files; the second micro-batch fails once after its first write."""

    def run_with_restart(table, job):
        rows = read_input(awkward_data, table)
        random.Random(3).shuffle(rows)
        batch_size = len(rows) // 3
        inputs = InputTables(spark, str(tmp_path))
        append_input_file(tmp_path, table, rows[:batch_size])
        job(inputs)
        append_input_file(tmp_path, table, rows[batch_size - 5 : 2 * batch_size])
        append_input_file(tmp_path, table, rows[2 * batch_size :] + rows[:5])

        def inject_failure_after(write_fn):
            return lambda *args, **kwargs: (write_fn(*args, **kwargs), 1 / 0)

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(
                RewritableTable, "upsert", inject_failure_after(RewritableTable.upsert)
            )
            patch.setattr(
                AppendOnlyTable, "append", inject_failure_after(AppendOnlyTable.append)
            )
            job(inputs)
        return job(inputs)

    return run_with_restart


def test_each_request_gets_exactly_one_response(spark, replay, warehouse, awkward_data):
    table = "score_requests"
    models = saved_models(spark, awkward_data)
    responses_df = replay(
        table,
        lambda inputs: streaming.answer_requests(
            warehouse, inputs.stream(table, 1), models
        ),
    )
    assert_same_rows(
        responses_df, run_reference_query(awkward_data, "stream_score_requests")
    )


@pytest.mark.parametrize("feed", [DEMAND, GENERATION], ids=lambda feed: feed.table.name)
def test_keys_and_rejected_payloads_are_stored_and_reported_exactly_once(
    replay, warehouse, awkward_data, feed
):
    added_by_table = replay(
        feed.payload_table,
        lambda inputs: streaming.load_bronze(warehouse, inputs, [feed], 1),
    )
    inserted, rejected = brute_force.ingest(awkward_data, feed, from_empty=True)
    for df in (
        warehouse.append_only(feed.table).read(),
        added_by_table[feed.table.full_name],
    ):
        assert values(df, *feed.table.key) == sorted(
            set(values(inserted, *feed.table.key))
        )
    assert_same_rows(warehouse.append_only(QUARANTINE).read().drop("payload"), rejected)


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_streaming_ingestion_inserts_same_keys_as_daily_job(spark, request, data):
    input_dir = request.getfixturevalue(data)
    inserted_keys = defaultdict(set)
    for feed in ALL_FEEDS:
        for row in brute_force.ingest(input_dir, feed)[0]:
            inserted_keys[feed.table.full_name, row[feed.series]].add(
                (row["timestamp"], row.get("fuel_type", ""))
            )
    expected = [
        {"table_name": table, "series": series, "added_rows": len(keys)}
        | {"earliest": min(keys)[0], "latest": max(keys)[0]}
        for (table, series), keys in inserted_keys.items()
    ]
    assert_same_rows(streams.stream_bronze_ingestion(spark, input_dir), expected)

    daily_rows = brute_force.ingest(input_dir, DEMAND)[0]
    streamed_rows = to_records(streams.stream_ingest_demand(spark, input_dir))
    assert values(streamed_rows, "region", "timestamp") == sorted(
        set(values(daily_rows, "region", "timestamp"))
    )
    assert all(row in daily_rows for row in streamed_rows)
