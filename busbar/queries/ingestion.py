"""Queries that parse raw payloads, ingest them into bronze and audit the results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from busbar.operators.frames import union_all, union_labelled
from busbar.operators.quality import coverage
from busbar.plans import audits, bronze, extracts, reports
from busbar.queries.common import read_bronze_tables, read, create_scratch_warehouse
from busbar.sources import feeds, grid, load, lookups, weather
from busbar.sources.feeds import ALL_FEEDS, Feed
from busbar.sources.inputs import InputTables
from busbar.storage.warehouse import QUARANTINE, Warehouse

DEFAULT_LOOKBACK = extracts.LookbackWindow(as_of=datetime(2024, 3, 1, 9, 40))


def parse_demand_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw demand payloads into typed hourly readings."""
    return grid.parse_demand(read(spark, data_dir, "demand_payloads"))


def parse_generation_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw generation payloads into typed hourly readings per fuel type."""
    return grid.parse_generation(read(spark, data_dir, "generation_payloads"))


def parse_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw weather payloads into one row per hour."""
    return weather.parse_weather(read(spark, data_dir, "weather_payloads"))


def parse_load_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw European load payloads into timestamped readings."""
    return load.parse_load(read(spark, data_dir, "load_payloads"))


def requested_demand_records(
    spark: SparkSession, data_dir: str, regions: list[str] | None = None
) -> DataFrame:
    """Return demand readings that match their request's region and window, optionally filtered to `regions`."""
    return grid.parse_requested_demand(
        read(spark, data_dir, "demand_payloads"), regions
    )


def requested_generation_records(
    spark: SparkSession, data_dir: str, regions: list[str] | None = None
) -> DataFrame:
    """Return generation readings that match their request's region and window, optionally filtered to `regions`."""
    return grid.parse_requested_generation(
        read(spark, data_dir, "generation_payloads"), regions
    )


def stitch_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each run's archive and forecast weather into one time series per region."""
    return weather.stitch_weather(read(spark, data_dir, "weather_payloads"))


def forecast_only_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's weather series from the forecast endpoint only, for use when the archive is unavailable."""
    return weather.stitch_weather(
        read(spark, data_dir, "weather_payloads"), archive_lag_days=None
    )


def resolve_weather_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each weather request's coordinates, setting `error` if they cannot be resolved."""
    inputs = InputTables(spark, data_dir)
    resolved_df = lookups.resolve_locations(
        inputs.read("weather_payloads"), inputs.read("grid_regions")
    )
    return resolved_df.select("payload_id", "region", "lat", "lon", "error")


def resolve_load_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each European load request's area code, setting `error` if it cannot be resolved."""
    inputs = InputTables(spark, data_dir)
    resolved_df = lookups.resolve_areas(
        inputs.read("load_payloads"), inputs.read("load_areas")
    )
    return resolved_df.select("payload_id", "country", "area_code", "error")


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected payloads and return their rejection reasons. Only the stored table keeps the raw text."""
    inputs = InputTables(spark, data_dir)
    quarantine = Warehouse.scratch(spark).append_only(QUARANTINE)
    quarantine.insert_unseen(
        union_all(
            feed.refused(feed.decode(inputs.read(feed.payload_table), inputs))
            for feed in ALL_FEEDS
        )
    )
    return quarantine.read().drop("payload")


def _ingest_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, [feed])
    bronze.run(warehouse, inputs, [feed])
    return bronze.with_numbers(warehouse.append_only(feed.table).read())


def ingest_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw payloads into the bronze demand table and return the table."""
    return _ingest_feed(spark, data_dir, feeds.DEMAND)


def ingest_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw payloads into the bronze generation table and return the table."""
    return _ingest_feed(spark, data_dir, feeds.GENERATION)


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw payloads into the bronze weather table and return the table."""
    return _ingest_feed(spark, data_dir, feeds.WEATHER)


def ingest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw payloads into the bronze European load table and return the table."""
    return _ingest_feed(spark, data_dir, feeds.LOAD)


def bronze_ingestion(
    spark: SparkSession, data_dir: str, european_load: bool = True
) -> DataFrame:
    """Run the bronze job and report each table's coverage, inserts and rejections."""
    selected_feeds = ALL_FEEDS if european_load else feeds.CORE_FEEDS
    inputs = InputTables(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, selected_feeds)
    return bronze.load_report(
        warehouse, bronze.run(warehouse, inputs, selected_feeds), selected_feeds
    )


def bronze_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row count and time range of each bronze table."""
    tables = read_bronze_tables(spark, data_dir)
    return union_labelled(
        {name: coverage(df, count="total_rows") for name, df in tables.items()},
        "table_name",
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate keys in each bronze table."""
    return reports.duplicate_keys(read_bronze_tables(spark, data_dir))


def ignored_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per series, the revisions in the raw payloads that are ignored because bronze is append-only."""
    return audits.audit_ignored_revisions(InputTables(spark, data_dir))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion latency in hours for each bronze table."""
    return audits.audit_arrival_delays(read_bronze_tables(spark, data_dir))


def avg_generation_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean raw generation per fuel code as a post-load sanity check."""
    return reports.avg_generation_by_fuel(read(spark, data_dir, "bronze_generation"))


def lookback_extract(
    spark: SparkSession,
    data_dir: str,
    window: extracts.LookbackWindow = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Extract a lookback window from the bronze tables and summarise it per series."""
    extracted_tables = extracts.extract_lookback(
        Warehouse.scratch(spark), read_bronze_tables(spark, data_dir), window
    )
    return bronze.series_report(extracted_tables)


def load_time_ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all European load readings with row numbers, in global chronological order."""
    return extracts.export_load(
        Warehouse.scratch(spark), read(spark, data_dir, "bronze_load")
    )
