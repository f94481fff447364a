"""Parse weather responses: JSON with a time array and one parallel array per variable under `hourly`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from busbar.functions.json_text import (
    TAG,
    array_elements,
    is_json_object,
    get_member,
    tag_strings,
    untag_string,
)
from busbar.functions.times import parse_minute
from busbar.operators.frames import evaluate_once
from busbar.operators.keys import first_per_key
from busbar.schemas import WEATHER_VARIABLES
from busbar.sources.responses import explode_valid_readings, rejection_reason_sql

# Archive data ends this many days before a run; the forecast endpoint covers the rest.
ARCHIVE_LAG_DAYS = 7
FORECAST_DAYS = 2

# Sort order for deduplicating a run's readings for the same hour. 'archive' sorts before 'forecast'.
PRECEDENCE = ("endpoint", "payload_id", "position")


def decode_weather(
    payloads: DataFrame, variables: Sequence[str] = WEATHER_VARIABLES
) -> DataFrame:
    """Decode weather responses, rejecting any with mismatched array lengths or an invalid timestamp.

    A variable is null if its array is missing or its element is not a JSON number.
    """
    hourly = f"from_json({tag_strings('payload')}, '`{TAG}hourly` map<string,string>').`{TAG}hourly`"
    parsed = evaluate_once(
        payloads,
        well_formed=is_json_object("payload"),
        arrays=f"transform_values({hourly}, (name, text) -> {array_elements('text')})",
    )
    with_arrays = evaluate_once(
        parsed, **{name: get_member("arrays", name) for name in ("time", *variables)}
    )

    reading_fields = ", ".join(
        [
            "place + 1 AS position",
            "text IS NOT NULL AS has_time",
            f"{parse_minute(untag_string('text'))} AS timestamp",
            *(
                f"try_cast(get({name}, place) AS DOUBLE) AS {name}"
                for name in variables
            ),
        ]
    )
    with_readings = evaluate_once(
        with_arrays,
        readings=f"filter(transform(`time`, (text, place) -> struct({reading_fields})), hour -> hour.has_time)",
    )
    has_length_mismatch = "exists(map_values(arrays), elements -> array_size(elements) != array_size(`time`))"
    has_invalid_timestamp = "exists(readings, hour -> hour.timestamp IS NULL)"
    reason = rejection_reason_sql(
        "well_formed", f"{has_length_mismatch} OR {has_invalid_timestamp}"
    )
    return with_readings.selectExpr(
        *payloads.columns, f"{reason} AS reason", "readings"
    )


def parse_weather(
    payloads: DataFrame, variables: Sequence[str] = WEATHER_VARIABLES
) -> DataFrame:
    """Return one row per hour for each valid response. Values and locations are not validated."""
    readings = explode_valid_readings(decode_weather(payloads, variables))
    return readings.select(
        "payload_id",
        "position",
        "run_at",
        "endpoint",
        "timestamp",
        "region",
        *variables,
    )


def stitch_weather(
    payloads: DataFrame,
    archive_lag_days: int | None = ARCHIVE_LAG_DAYS,
    days_forward: int = FORECAST_DAYS,
) -> DataFrame:
    """Merge older archive readings and newer forecast readings into one time series per run and region.

    The endpoints overlap on the boundary day, where the archive takes precedence. If `archive_lag_days`
    is None, the archive is ignored and the forecast endpoint covers the whole window.
    """
    lag_days = "days_back" if archive_lag_days is None else archive_lag_days
    age_days = "datediff(run_at, timestamp)"
    archive_filter = f"endpoint = 'archive' AND days_back > {lag_days} AND {age_days} BETWEEN {lag_days} AND days_back"
    forecast_filter = f"endpoint = 'forecast' AND {age_days} BETWEEN {-days_forward} AND least(days_back, {lag_days})"
    key = ("run_at", "timestamp", "region")
    readings = (
        explode_valid_readings(decode_weather(payloads))
        .where(f"({archive_filter}) OR ({forecast_filter})")
        .select(*key, *PRECEDENCE, *WEATHER_VARIABLES)
    )
    return first_per_key(readings, key, PRECEDENCE).drop("payload_id", "position")
