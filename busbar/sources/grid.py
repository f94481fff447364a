"""Parse demand and generation responses: JSON with one record per hour under `response.data`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from busbar.functions.json_text import is_json_object
from busbar.functions.numbers import parse_decimal
from busbar.functions.times import hours_between, parse_hour, start_of_hour
from busbar.operators.frames import evaluate_once
from busbar.sources.responses import (
    explode_valid_readings,
    filter_by_series,
    rejection_reason_sql,
)

# Record type for actual demand, as opposed to forecasts and interchange.
DEMAND_TYPE = "D"

_READING_COLUMNS = ("payload_id", "run_at", "timestamp", "region")


def _records_sql(fields: Sequence[str]) -> str:
    """Build SQL that extracts a payload's records with every field as a string."""
    record_type = f"struct<{','.join(f'{name}:string' for name in fields)}>"

    def data_array_sql(element_type: str) -> str:
        return f"from_json(payload, 'response struct<data:array<{element_type}>>').response.data"

    # A single non-object element makes the typed array null, so fall back to parsing each record separately.
    return f"coalesce({data_array_sql(record_type)}, transform({data_array_sql('string')}, text -> from_json(text, '{record_type}')))"


def _decode_payloads(
    payloads: DataFrame, measure: str, field_mapping: dict[str, str], predicate: str
) -> DataFrame:
    """Decode records matching `predicate` into `measure` readings, copying fields to columns per `field_mapping`."""
    reading_fields = ", ".join(
        [
            "record.period IS NOT NULL AS has_period",
            f"{parse_hour('record.period')} AS timestamp",
            f"{parse_decimal('record.value')} AS {measure}",
            *(f"record.{field} AS {column}" for field, column in field_mapping.items()),
        ]
    )
    parsed = evaluate_once(
        payloads,
        well_formed=is_json_object("payload"),
        records=f"transform({_records_sql(['period', 'value', *field_mapping])}, record -> struct({reading_fields}))",
    )
    has_invalid_period = (
        "exists(records, record -> record.has_period AND record.timestamp IS NULL)"
    )
    is_valid_record = (
        f"record.timestamp IS NOT NULL AND record.{measure} IS NOT NULL AND {predicate}"
    )
    return parsed.selectExpr(
        *payloads.columns,
        f"{rejection_reason_sql('well_formed', has_invalid_period)} AS reason",
        f"filter(records, record -> {is_valid_record}) AS readings",
    )


def decode_demand(payloads: DataFrame) -> DataFrame:
    """Decode demand responses. An invalid period rejects the response; an invalid value drops only its record."""
    field_mapping = {"type": "record_type", "respondent": "respondent"}
    return _decode_payloads(
        payloads, "demand_mwh", field_mapping, f"record.record_type = '{DEMAND_TYPE}'"
    )


def decode_generation(payloads: DataFrame) -> DataFrame:
    """Decode generation responses without normalizing fuel codes."""
    field_mapping = {"fueltype": "fuel_type", "respondent": "respondent"}
    return _decode_payloads(
        payloads, "generation_mwh", field_mapping, "record.fuel_type IS NOT NULL"
    )


def parse_demand(payloads: DataFrame) -> DataFrame:
    """Return demand readings from all valid responses, labeled with the requested region."""
    return explode_valid_readings(decode_demand(payloads)).select(
        *_READING_COLUMNS, "demand_mwh"
    )


def parse_generation(payloads: DataFrame) -> DataFrame:
    """Return generation readings from all valid responses, across all pages."""
    return explode_valid_readings(decode_generation(payloads)).select(
        *_READING_COLUMNS, "fuel_type", "generation_mwh"
    )


def _filter_to_request_scope(decoded: DataFrame) -> DataFrame:
    age_hours = hours_between("timestamp", start_of_hour("run_at"))
    return explode_valid_readings(decoded).where(
        f"respondent = region AND {age_hours} BETWEEN 0 AND days_back * 24L"
    )


def parse_requested_demand(
    payloads: DataFrame, regions: Sequence[str] | None = None
) -> DataFrame:
    """Return demand readings that match the request's respondent and fall within its lookback window.

    The `regions` filter is applied before any response is parsed.
    """
    decoded = decode_demand(filter_by_series(payloads, "region", regions))
    return _filter_to_request_scope(decoded).select(*_READING_COLUMNS, "demand_mwh")


def parse_requested_generation(
    payloads: DataFrame, regions: Sequence[str] | None = None
) -> DataFrame:
    """Return generation readings for all fuel types, filtered as in `parse_requested_demand`."""
    decoded = decode_generation(filter_by_series(payloads, "region", regions))
    return _filter_to_request_scope(decoded).select(
        *_READING_COLUMNS, "fuel_type", "generation_mwh"
    )
