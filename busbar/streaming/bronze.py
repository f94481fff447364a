"""Streaming ingestion of API responses into the bronze layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from busbar.plans.bronze import ingest
from busbar.runtime import map_concurrently
from busbar.sources.feeds import ALL_FEEDS, Feed
from busbar.sources.inputs import InputTables
from busbar.storage.warehouse import Warehouse
from busbar.streaming.runner import drain


def load_bronze(
    warehouse: Warehouse,
    inputs: InputTables,
    feeds: Sequence[Feed] = ALL_FEEDS,
    files_per_batch: int | None = None,
    series: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Run one stream per feed and return all rows it has appended across restarts, keyed by table name.

    A run's responses may span micro-batches, so duplicates within a run cannot all be preserved as in the
    daily job. Instead, each new key is inserted exactly once.
    """

    def stream_feed(feed: Feed) -> DataFrame:
        table = warehouse.append_only(feed.table)
        start_load_id = warehouse.bookmark(feed.table.full_name).setdefault(
            table.last_load()
        )
        drain(
            warehouse,
            feed.table.full_name,
            inputs.stream(feed.payload_table, files_per_batch),
            lambda batch_df: ingest(
                warehouse, feed, feed.select(batch_df, series), inputs, one_per_key=True
            ),
        )
        return table.read_since(start_load_id)

    appended_dfs = map_concurrently(warehouse.spark, stream_feed, feeds)
    return {feed.table.full_name: df for feed, df in zip(feeds, appended_dfs)}
