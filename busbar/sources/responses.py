"""Shared helpers for decoding raw responses.

Decoding adds two columns to a raw response: `readings` and a rejection `reason`, which is null for valid
responses. Invalid responses are flagged instead of raising an error, so they cannot fail the batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_by_series(
    payloads: DataFrame, column: str, series: Sequence[str] | None
) -> DataFrame:
    """Filter responses by requested region or country. Return all responses if `series` is None."""
    return (
        payloads if series is None else payloads.where(F.col(column).isin(list(series)))
    )


def rejection_reason_sql(is_well_formed: str, has_invalid_content: str) -> str:
    """Build SQL that returns a payload's first validation failure, or null if it is valid."""
    return (
        "CASE WHEN payload IS NULL OR payload = '' THEN 'empty' "
        f"WHEN NOT ({is_well_formed}) THEN 'malformed' WHEN {has_invalid_content} THEN 'bad_content' END"
    )


def explode_valid_readings(decoded: DataFrame) -> DataFrame:
    """Explode valid responses into one row per reading, keeping the request columns."""
    request_columns = [
        name
        for name in decoded.columns
        if name not in ("payload", "reason", "readings")
    ]
    return decoded.where("reason IS NULL").selectExpr(
        *request_columns, "inline(readings)"
    )
