"""Parse European load documents: XML time series whose points are indexed from the start of a period.

Spark's `from_xml` ignores namespaces and content after the root element, so it is only used for documents a regex
identifies as simple: well-formed, in the standard layout, and entirely in the load namespace. All other documents
fall back to a Python UDF.
"""

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from busbar.functions.literals import text_literal
from busbar.functions.numbers import parse_decimal
from busbar.functions.times import parse_minute
from busbar.operators.frames import evaluate_once
from busbar.sources.responses import explode_valid_readings, rejection_reason_sql

# XML namespace of the IEC 62325 generation and load document.
LOAD_NAMESPACE = "urn:iec62325.351:tc57wg16:451-6:generationloaddocument:3:0"

_NS = f"{{{LOAD_NAMESPACE}}}"
_POINT_TYPE = pa.struct({"position": pa.string(), "quantity": pa.string()})
_PERIODS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.string(),
            "resolution": pa.string(),
            "points": pa.list_(_POINT_TYPE),
        }
    )
)

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_TEXT_PATTERN = r"[\t\r\n -~&&[^<>&]]*+"
_IGNORED_TAG_PATTERN = r"(?!(?:TimeSeries|Period|timeInterval|start|resolution|Point|position|quantity)[ />])[A-Za-z][\w.]*+"


def _parent_element_pattern(name: str, *children: str) -> str:
    return f"<{name}>{_WHITESPACE_PATTERN}{''.join(children)}</{name}>{_WHITESPACE_PATTERN}"


def _optional_element_pattern(name: str) -> str:
    return f"(?:<{name}>{_TEXT_PATTERN}</{name}>{_WHITESPACE_PATTERN}|<{name}/>{_WHITESPACE_PATTERN})?+"


def _ignored_elements_pattern(group_prefix: str, depth: int = 2) -> str:
    """Build a regex for elements irrelevant to the readings. `group_prefix` keeps capture group names unique."""
    group = f"{group_prefix}{depth}"
    content = _TEXT_PATTERN + (
        _ignored_elements_pattern(group_prefix, depth - 1) if depth > 1 else ""
    )
    return rf'(?:<(?<{group}>{_IGNORED_TAG_PATTERN})(?: (?!xml)[A-Za-z]++="\w*+")?+>{content}</\k<{group}>>{_WHITESPACE_PATTERN})*+'


_SIMPLE_PERIOD_PATTERN = _parent_element_pattern(
    "Period",
    f"(?:{_parent_element_pattern('timeInterval', _optional_element_pattern('start'), _optional_element_pattern('end'))})?+",
    _optional_element_pattern("resolution"),
    f"(?:{_parent_element_pattern('Point', _optional_element_pattern('position'), _optional_element_pattern('quantity'), _ignored_elements_pattern('point'))})*+",
)
_SIMPLE_DOCUMENT_PATTERN = (
    rf'\A(?:<\?xml version="1\.0"(?: encoding="(?i:utf-8)")?\?>)?+{_WHITESPACE_PATTERN}'
    rf'<(?<root>{_IGNORED_TAG_PATTERN}) xmlns="\Q{LOAD_NAMESPACE}\E">{_WHITESPACE_PATTERN}{_ignored_elements_pattern("head")}'
    f"(?:{_parent_element_pattern('TimeSeries', _ignored_elements_pattern('series'), f'(?:{_SIMPLE_PERIOD_PATTERN})*+')})*+"
    rf"{_ignored_elements_pattern('tail')}</\k<root>>{_WHITESPACE_PATTERN}\z"
)
_DOCUMENT_SCHEMA = """TimeSeries array<struct<Period: array<struct<
    timeInterval: struct<start: string>, resolution: string, Point: array<struct<position: string, quantity: string>>
>>>>"""


def _simple_periods_sql() -> str:
    """Build the SQL equivalent of `_parse_periods` for simple documents."""
    series = f"coalesce(from_xml(payload, '{_DOCUMENT_SCHEMA}').TimeSeries, array())"
    first_periods = f"transform({series}, series -> get(series.Period, 0))"
    complete_periods = f"filter({first_periods}, period -> period.timeInterval.start IS NOT NULL AND period.resolution IS NOT NULL)"
    point_struct = "struct(coalesce(point.position, '') AS position, coalesce(point.quantity, '') AS quantity)"
    points = f"transform(coalesce(period.Point, array()), point -> {point_struct})"
    return f"transform({complete_periods}, period -> struct(period.timeInterval.start, period.resolution, {points} AS points))"


def _parse_periods(document: str) -> list[tuple] | None:
    """Extract the first period of each series as raw strings, or return None for malformed XML.

    A series is skipped if its first period lacks a start or a resolution.
    """
    try:
        root = ElementTree.fromstring(document)
    except (ElementTree.ParseError, ValueError):
        return None

    def parse_point(point: ElementTree.Element) -> tuple[str, str]:
        return (
            point.findtext(f"{_NS}position", "").strip(),
            point.findtext(f"{_NS}quantity", "").strip(),
        )

    periods = []
    for series in root.iterfind(f".//{_NS}TimeSeries"):
        for period in series.findall(f"{_NS}Period")[:1]:
            start = period.findtext(f"{_NS}timeInterval/{_NS}start")
            resolution = period.findtext(f"{_NS}resolution")
            if start is not None and resolution is not None:
                points = [parse_point(point) for point in period.findall(f"{_NS}Point")]
                periods.append((start.strip(), resolution.strip(), points))
    return periods


def _extract_periods(documents: pa.Array) -> pa.Array:
    return pa.array(
        (_parse_periods(text.as_py()) if text.is_valid else None for text in documents),
        _PERIODS_TYPE,
    )


def decode_load(payloads: DataFrame) -> DataFrame:
    """Decode load documents, rejecting any with an unparseable start, resolution, position or quantity."""
    extract_periods_udf = F.arrow_udf(_extract_periods, from_arrow_type(_PERIODS_TYPE))
    point_struct = (
        r"struct(try_cast(regexp_extract(point.position, r'\A[+-]?[0-9]+\z', 0) AS DOUBLE) - 1 AS steps, "
        f"point.quantity != '' AS has_quantity, {parse_decimal('point.quantity')} AS load_mw)"
    )
    period_struct = (
        f"struct({parse_minute('period.start', suffix='Z')} AS start, "
        r"try_cast(regexp_extract(period.resolution, r'\APT([0-9]+)M\z') AS DOUBLE) AS step_minutes, "
        f"transform(period.points, point -> {point_struct}) AS points)"
    )
    classified = evaluate_once(
        payloads, plain=f"payload RLIKE {text_literal(_SIMPLE_DOCUMENT_PATTERN)}"
    )
    parsed = evaluate_once(
        classified.withColumn(
            "texts", extract_periods_udf(F.expr("IF(plain, NULL, payload)"))
        ),
        periods=f"transform(IF(plain, {_simple_periods_sql()}, texts), period -> {period_struct})",
    )

    point_timestamp = "try_add(period.start, try_multiply(INTERVAL '1' MINUTE, point.steps * period.step_minutes))"
    points_with_quantity = "filter(period.points, point -> point.has_quantity)"
    period_readings = f"transform({points_with_quantity}, point -> struct({point_timestamp} AS timestamp, point.load_mw AS load_mw))"
    with_readings = evaluate_once(
        parsed, readings=f"flatten(transform(periods, period -> {period_readings}))"
    )

    has_invalid_period = (
        "exists(periods, period -> period.start IS NULL OR period.step_minutes IS NULL "
        "OR exists(period.points, point -> point.steps IS NULL))"
    )
    has_invalid_reading = (
        "exists(readings, reading -> reading.load_mw IS NULL "
        "OR coalesce(year(reading.timestamp), 0) NOT BETWEEN 1 AND 9999)"
    )
    reason = rejection_reason_sql(
        "periods IS NOT NULL", f"{has_invalid_period} OR {has_invalid_reading}"
    )
    return with_readings.selectExpr(
        *payloads.columns, f"{reason} AS reason", "readings"
    )


def parse_load(payloads: DataFrame) -> DataFrame:
    """Return one timestamped reading per point that has a quantity, labeled with the requested country."""
    readings = explode_valid_readings(decode_load(payloads))
    return readings.select("payload_id", "run_at", "timestamp", "country", "load_mw")
