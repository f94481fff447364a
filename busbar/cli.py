"""Command-line interface with one subcommand per job. Each prints the first rows of its result."""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from busbar import streaming
from busbar.models.boosting import Boosting
from busbar.models.ensemble import MissingInputsError
from busbar.models.split import TrainTestSplit
from busbar.models.store import ModelStore, ModelNotFoundError, SavedModels
from busbar.plans import (
    anomalies,
    bronze,
    carbon,
    daily,
    evaluation,
    exploration,
    extracts,
    forecasts,
    gold,
    refresh,
    scoring,
    silver,
    training,
)
from busbar.queries import catalog
from busbar.session import build_session
from busbar.sources.feeds import ALL_FEEDS, CORE_FEEDS, Feed
from busbar.sources.inputs import InputTables
from busbar.sources.landing import LandingFolder
from busbar.storage import warehouse as tables
from busbar.storage.tables import TableSpec
from busbar.storage.warehouse import Warehouse


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_key_value(text: str) -> tuple[str, object]:
    key, value = text.split("=", 1)
    return key, json.loads(value)


OPTIONS = {
    "--inputs": {
        "required": True,
        "help": "folder of input tables, each named <table>.parquet",
    },
    "--landing": {
        "help": "read the responses from this folder of text files instead of from --inputs"
    },
    "landing_folder": {
        "help": "folder in which the responses land, with a subfolder per feed"
    },
    "--series": {"nargs": "+", "help": "load only these regions and countries"},
    "--refit": {
        "action": "store_true",
        "help": "first fit new models to all of gold, the newest rows included",
    },
    "--partitions": {
        "type": int,
        "help": "the most tasks of a pass over the training rows",
    },
    "--import-history": {
        "action": "store_true",
        "help": "start absent bronze tables from those in --inputs",
    },
    "--no-european-load": {
        "action": "store_true",
        "help": "leave out the European load feed",
    },
    "--approximate-medians": {
        "action": "store_true",
        "help": "fill weather gaps from a one-pass sketch",
    },
    "--shorten": {
        "type": int,
        "default": 1,
        "help": "divide all tree counts by this, for a trial run",
    },
    "--model-uri": {"help": "the model to use instead of the newest"},
    "--input-models": {
        "action": "store_true",
        "help": "use the saved_models of --inputs, not those trained here",
    },
    "--files-per-batch": {"type": int, "help": "the most files that one batch reads"},
    "--as-of": {
        "type": _parse_utc_time,
        "required": True,
        "help": "end of the window, such as 2024-03-01T09:40",
    },
    "--days-back": {
        "type": int,
        "default": extracts.LookbackWindow.days_back,
        "help": "length of the window",
    },
    "--days-forward": {
        "type": int,
        "default": extracts.LookbackWindow.days_forward,
        "help": "days of weather forecast",
    },
    "--set": {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "help": "a query's argument, such as shorten=1",
    },
    "statement": {
        "help": "a SELECT over views such as bronze_load, silver_demand and gold_features"
    },
    "name": {
        "choices": sorted(catalog.all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}


def _input_tables(warehouse: Warehouse, args: Namespace) -> InputTables:
    return InputTables(warehouse.spark, args.inputs)


def _prepare_feeds(warehouse: Warehouse, args: Namespace) -> Sequence[Feed]:
    feeds = CORE_FEEDS if args.no_european_load else ALL_FEEDS
    if args.import_history:
        bronze.import_history(warehouse, _input_tables(warehouse, args), feeds)
    return feeds


def _read_gold(warehouse: Warehouse) -> DataFrame:
    return warehouse.rewritable(tables.GOLD_FEATURES).read_existing()


def _models(warehouse: Warehouse, args: Namespace) -> SavedModels:
    if args.input_models:
        return SavedModels(_input_tables(warehouse, args).read("saved_models"))
    return ModelStore(warehouse, scoring.MODEL_NAME).models()


def _read_stream(warehouse: Warehouse, args: Namespace, table: TableSpec) -> DataFrame:
    return warehouse.append_only(table).stream(args.files_per_batch)


def _day_ahead_models(args: Namespace) -> list[Boosting]:
    return [
        model_config.shortened(args.shorten)
        for model_config in forecasts.DAY_AHEAD_MODELS
    ]


def _run_bronze(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Merge landed responses into the bronze tables."""
    feeds = _prepare_feeds(warehouse, args)
    inputs = _input_tables(warehouse, args)
    if args.landing:
        landing = LandingFolder(warehouse.spark, args.landing)
        return bronze.load_from_files(warehouse, landing, inputs, feeds, args.series)
    return bronze.load_report(
        warehouse, bronze.run(warehouse, inputs, feeds, series=args.series), feeds
    )


def _run_silver(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Rebuild the silver tables from bronze."""
    bronze_rows = silver.BronzeRows.from_warehouse(warehouse)
    silver.run(warehouse, bronze_rows, exact_medians=not args.approximate_medians)
    return silver.report_quality(warehouse, bronze_rows)


def _run_gold(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Rebuild the gold feature table from silver."""
    return gold.run(warehouse)


def _run_daily(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run bronze, silver and gold in order."""
    return daily.run(
        warehouse,
        _input_tables(warehouse, args),
        _prepare_feeds(warehouse, args),
        args.series,
    )


def _refresh_gold(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Merge the effects of new bronze loads into gold."""
    return refresh.run(warehouse)


def _explore(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Store every statistical profile of gold."""
    return exploration.run(warehouse)


def _train(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Tune, record and explain the demand model."""
    return training.run(
        warehouse,
        _read_gold(warehouse),
        shorten=args.shorten,
        partitions=args.partitions,
    )


def _score(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Validate and score the logged requests."""
    requests = _input_tables(warehouse, args).read("score_requests")
    return scoring.run(warehouse, requests, _models(warehouse, args), args.model_uri)


def _score_gold(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Store a trained model's prediction and residual for every gold row."""
    models = ModelStore(warehouse, scoring.MODEL_NAME).models()
    return evaluation.score_gold(
        warehouse, TrainTestSplit().label(_read_gold(warehouse)), models, args.model_uri
    )


def _forecast_demand(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Train and test the day-ahead demand ensemble."""
    return forecasts.forecast_demand(
        warehouse, _read_gold(warehouse), _day_ahead_models(args)
    )


def _forecast_next_day(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Forecast the coming 24 hours with the newest day-ahead ensemble."""
    if args.refit:
        forecasts.refit_day_ahead(
            warehouse, _read_gold(warehouse), _day_ahead_models(args)
        )
    return forecasts.forecast_next_day(warehouse, _read_gold(warehouse))


def _forecast_renewables(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Train and test the solar and wind models."""
    model_config = forecasts.RENEWABLE_MODEL.shortened(args.shorten)
    return forecasts.forecast_renewables(warehouse, _read_gold(warehouse), model_config)


def _forecast_carbon(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Predict carbon intensity from silver, and store the green windows."""
    specs = (tables.SILVER_DEMAND, tables.SILVER_GENERATION, tables.SILVER_WEATHER)
    demand, generation, weather = (
        warehouse.rewritable(spec).read_existing() for spec in specs
    )
    intensity = carbon.compute_hourly_intensity(
        generation, _input_tables(warehouse, args).read("emission_factors")
    )
    predictions = carbon.forecast_intensity(warehouse, intensity, demand, weather)
    return warehouse.save(
        "forecasts/green_windows", carbon.find_green_windows(predictions)
    )


def _detect_anomalies(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Score every gold row with an isolation forest."""
    return anomalies.run(warehouse, _read_gold(warehouse))


def _stream_bronze(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load the response files that have landed since the last call, and report all that this stream has added."""
    feeds = _prepare_feeds(warehouse, args)
    added_rows = streaming.load_bronze(
        warehouse,
        _input_tables(warehouse, args),
        feeds,
        args.files_per_batch,
        args.series,
    )
    return bronze.series_report(added_rows, count="added_rows")


def _stream_landing(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Take newly landed demand and generation responses through bronze, silver and the fuel mix to spike alerts."""
    return streaming.follow_landing(
        warehouse, LandingFolder(warehouse.spark, args.landing_folder), args.series
    )


def _stream_demand(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Upsert new bronze demand loads into silver."""
    return streaming.maintain_silver_demand(
        warehouse, _read_stream(warehouse, args, tables.BRONZE_DEMAND)
    )


def _stream_alerts(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Update silver demand and the spike alerts from new bronze demand loads."""
    return streaming.maintain_spike_alerts(
        warehouse, _read_stream(warehouse, args, tables.BRONZE_DEMAND)
    )


def _stream_fuel_mix(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Update the fuel mix from new bronze generation loads."""
    return streaming.maintain_fuel_mix(
        warehouse, _read_stream(warehouse, args, tables.BRONZE_GENERATION)
    )


def _stream_requests(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Answer the requests that have been logged since the last call."""
    requests = _input_tables(warehouse, args).stream(
        "score_requests", args.files_per_batch
    )
    return streaming.answer_requests(
        warehouse, requests, _models(warehouse, args), args.model_uri
    )


def _extract(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Extract a look-back window from the bronze tables."""
    window = extracts.LookbackWindow(args.as_of, args.days_back, args.days_forward)
    return bronze.series_report(
        extracts.extract_lookback(
            warehouse, extracts.read_lookback_partitions(warehouse, window), window
        )
    )


def _export_load(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Export European load in one chronological order."""
    return extracts.export_load(
        warehouse, warehouse.append_only(tables.BRONZE_LOAD).read_existing()
    )


def _run_sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a SQL statement over the stored tables."""
    warehouse.expose_all()
    return warehouse.spark.sql(args.statement)


def _run_query(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a ready-made query on the input tables, and store it under queries/."""
    query = catalog.all_queries()[args.name]
    return warehouse.save(
        f"queries/{args.name}", query(warehouse.spark, args.inputs, **dict(args.set))
    )


_FEED_OPTIONS = ("--inputs", "--import-history", "--no-european-load", "--series")
_MODEL_OPTIONS = ("--inputs", "--model-uri", "--input-models")
_STREAM_OPTIONS = ("--files-per-batch",)

JOBS: dict[str, tuple[Callable[[Warehouse, Namespace], DataFrame], Sequence[str]]] = {
    "bronze": (_run_bronze, (*_FEED_OPTIONS, "--landing")),
    "silver": (_run_silver, ("--approximate-medians",)),
    "gold": (_run_gold, ()),
    "daily": (_run_daily, _FEED_OPTIONS),
    "refresh-gold": (_refresh_gold, ()),
    "explore": (_explore, ()),
    "train": (_train, ("--shorten", "--partitions")),
    "score": (_score, _MODEL_OPTIONS),
    "score-gold": (_score_gold, ("--model-uri",)),
    "forecast-demand": (_forecast_demand, ("--shorten",)),
    "forecast-next-day": (_forecast_next_day, ("--refit", "--shorten")),
    "forecast-renewables": (_forecast_renewables, ("--shorten",)),
    "forecast-carbon": (_forecast_carbon, ("--inputs",)),
    "detect-anomalies": (_detect_anomalies, ()),
    "stream-bronze": (_stream_bronze, (*_FEED_OPTIONS, "--files-per-batch")),
    "stream-landing": (_stream_landing, ("landing_folder", "--series")),
    "stream-demand": (_stream_demand, _STREAM_OPTIONS),
    "stream-alerts": (_stream_alerts, _STREAM_OPTIONS),
    "stream-fuel-mix": (_stream_fuel_mix, _STREAM_OPTIONS),
    "stream-requests": (_stream_requests, (*_MODEL_OPTIONS, "--files-per-batch")),
    "extract": (_extract, ("--as-of", "--days-back", "--days-forward")),
    "export-load": (_export_load, ()),
    "sql": (_run_sql, ("statement",)),
    "query": (_run_query, ("name", "--inputs", "--set")),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--warehouse",
        required=True,
        help="folder of the stored tables; created if absent",
    )
    common.add_argument(
        "--grain",
        choices=("month", "day"),
        help="partition span of a new warehouse (default: day)",
    )
    common.add_argument(
        "--buckets",
        type=int,
        help="region buckets per partition of a new warehouse (default: 4)",
    )
    common.add_argument(
        "--catalog-prefix",
        help="also register tables in the databases <prefix>_<layer>",
    )
    common.add_argument("--master", help="Spark master, unless spark-submit names one")
    common.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="busbar", description="Electricity-grid analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, options) in JOBS.items():
        summary = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def run_job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the job selected by the parsed arguments."""
    return args.job(
        Warehouse(spark, args.warehouse, args.grain, args.catalog_prefix, args.buckets),
        args,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the job and print its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("busbar").setLevel(logging.INFO)
    try:
        result = run_job(build_session(args.master), args)
    except (FileNotFoundError, MissingInputsError, ModelNotFoundError) as error:
        raise SystemExit(f"busbar: {error}") from error
    result.show(args.show, truncate=False)
