"""Brute-force Python reference implementations of logic that cannot be expressed in SQL."""

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from itertools import combinations, groupby
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from busbar.schemas import WEATHER_VARIABLES
from busbar.sources.feeds import Feed
from busbar.sources.load import LOAD_NAMESPACE
from tests.support import Record, read_input


class RejectedResponseError(Exception):
    """Raised when a response is rejected and yields no rows. The argument is the rejection reason."""


def _number(value: object) -> float | None:
    is_decimal_text = isinstance(value, str) and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value
    )
    if (is_decimal_text or type(value) in (int, float)) and math.isfinite(float(value)):
        return float(value)
    return None


def _parse_timestamp(text: object, fmt: str) -> datetime:
    try:
        timestamp = datetime.strptime(text, fmt)
    except (TypeError, ValueError):
        raise RejectedResponseError("bad_content") from None
    if timestamp.strftime(fmt) != text:
        raise RejectedResponseError("bad_content")
    return timestamp


def _extract_json_path(text: str, *path: str) -> object:
    def reject_constant(_: str) -> None:
        raise ValueError

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        raise RejectedResponseError("malformed") from None
    if not isinstance(value, dict):
        raise RejectedResponseError("malformed")
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def _parse_grid_records(text: str) -> Iterator[tuple[dict, datetime, float]]:
    data = _extract_json_path(text, "response", "data")
    for record in data if isinstance(data, list) else []:
        if isinstance(record, dict) and record.get("period") is not None:
            timestamp = _parse_timestamp(record["period"], "%Y-%m-%dT%H")
            value = _number(record.get("value"))
            if value is not None:
                yield record, timestamp, value


def _parse_demand(text: str) -> Iterator[Record]:
    for record, timestamp, value in _parse_grid_records(text):
        if record.get("type") == "D":
            yield {"timestamp": timestamp, "demand_mwh": value}


def _parse_generation(text: str) -> Iterator[Record]:
    for record, timestamp, value in _parse_grid_records(text):
        if record.get("fueltype") is not None:
            yield {
                "timestamp": timestamp,
                "fuel_type": record["fueltype"],
                "generation_mwh": value,
            }


def _parse_weather(text: str) -> Iterator[Record]:
    hourly = _extract_json_path(text, "hourly")
    fields = hourly.items() if isinstance(hourly, dict) else ()
    arrays = {name: value for name, value in fields if isinstance(value, list)}
    if "time" not in arrays:
        return
    if len({len(array) for array in arrays.values()}) > 1:
        raise RejectedResponseError("bad_content")
    for index, raw_time in enumerate(arrays["time"]):
        if raw_time is not None:
            raw_values = {
                name: arrays[name][index] if name in arrays else None
                for name in WEATHER_VARIABLES
            }
            measurements = {
                name: float(raw) if type(raw) in (int, float) else None
                for name, raw in raw_values.items()
            }
            yield {
                "position": index + 1,
                "timestamp": _parse_timestamp(raw_time, "%Y-%m-%dT%H:%M"),
                **measurements,
            }


def _find_children(element: minidom.Element, *path: str) -> list[minidom.Element]:
    matches = [element]
    for name in path:
        nodes = (node for parent in matches for node in parent.childNodes)
        matches = [
            node
            for node in nodes
            if (node.namespaceURI, node.localName) == (LOAD_NAMESPACE, name)
        ]
    return matches


def _find_text(element: minidom.Element, *path: str) -> str | None:
    for child in _find_children(element, *path):
        return "".join(
            node.data for node in child.childNodes if isinstance(node, minidom.Text)
        ).strip()
    return None


def _parse_period_readings(period: minidom.Element) -> Iterator[Record]:
    start = _find_text(period, "timeInterval", "start")
    resolution = _find_text(period, "resolution")
    if start is None or resolution is None:
        return
    start = _parse_timestamp(start, "%Y-%m-%dT%H:%MZ")
    if not re.fullmatch(r"PT\d+M", resolution):
        raise RejectedResponseError("bad_content")
    for point in _find_children(period, "Point"):
        position = _find_text(point, "position") or ""
        quantity = _find_text(point, "quantity")
        if not re.fullmatch(r"[+-]?\d+", position) or (
            quantity and _number(quantity) is None
        ):
            raise RejectedResponseError("bad_content")
        if quantity:
            offset = timedelta(minutes=(int(position) - 1) * int(resolution[2:-1]))
            yield {"timestamp": start + offset, "load_mw": _number(quantity)}


def _parse_load(text: str) -> Iterator[Record]:
    try:
        for series in minidom.parseString(text).getElementsByTagNameNS(
            LOAD_NAMESPACE, "TimeSeries"
        ):
            for period in _find_children(series, "Period")[:1]:
                yield from _parse_period_readings(period)
    except ExpatError:
        raise RejectedResponseError("malformed") from None
    except OverflowError:
        raise RejectedResponseError("bad_content") from None


_PARSERS = {
    "demand": _parse_demand,
    "generation": _parse_generation,
    "weather": _parse_weather,
    "load": _parse_load,
}


def decode(feed: Feed, response: Record) -> tuple[list[Record], str | None]:
    """Return a response's parsed readings with request metadata attached, and the rejection reason, if any."""
    if not response["payload"]:
        return [], "empty"
    request = {
        name: response[name]
        for name in ("payload_id", "run_at", "endpoint", feed.series)
        if name in response
    }
    try:
        return [
            request | reading
            for reading in _PARSERS[feed.table.name](response["payload"])
        ], None
    except RejectedResponseError as error:
        return [], error.args[0]


def _parse_landed_responses(
    data_dir: str, feed: Feed
) -> tuple[list[Record], list[Record]]:
    known_series = (
        {row[feed.series] for row in read_input(data_dir, feed.lookup.table)}
        if feed.lookup
        else None
    )
    readings, rejected = [], []
    for response in read_input(data_dir, feed.payload_table):
        has_coordinates = (
            response.get("lat") is not None and response.get("lon") is not None
        )
        is_known = (
            known_series is None
            or has_coordinates
            or response[feed.series] in known_series
        )
        rows, reason = decode(feed, response) if is_known else ([], "unknown_series")
        readings += rows
        if reason:
            request = {
                "payload_id": response["payload_id"],
                "run_at": response["run_at"],
            }
            origin = {"table_name": feed.payload_table, "series": response[feed.series]}
            rejected.append(request | origin | {"reason": reason})
    return readings, rejected


def group_values_by_load(
    data_dir: str, feed: Feed
) -> dict[tuple, dict[tuple[bool, datetime], list[float]]]:
    """Group values by key and then by load, identified as (is_landed, load time). Keys containing nulls are skipped."""
    stored = [
        ((False, row["ingested_at"]), row)
        for row in read_input(data_dir, feed.table.full_name)
    ]
    landed = [
        ((True, row["run_at"]), row)
        for row in _parse_landed_responses(data_dir, feed)[0]
    ]
    values_by_key = defaultdict(lambda: defaultdict(list))
    for load_id, row in stored + landed:
        key = tuple(row[name] for name in feed.table.key)
        value = _number(row[feed.measure])
        if None not in key:
            values_by_key[key][load_id] += [] if value is None else [value]
    return values_by_key


def ingest(
    data_dir: str, feed: Feed, from_empty: bool = False
) -> tuple[list[Record], list[Record]]:
    """Replay a feed's runs in order and return the inserted rows and the rejected responses."""
    readings, rejected = _parse_landed_responses(data_dir, feed)

    def get_key(row: Record) -> tuple:
        return tuple(row[name] for name in feed.table.key)

    existing_keys = (
        set()
        if from_empty
        else set(map(get_key, read_input(data_dir, feed.table.full_name)))
    )
    readings.sort(
        key=lambda row: (row["run_at"], row.get("endpoint", ""), row["payload_id"])
    )
    inserted = []
    for run_at, run_rows in groupby(readings, lambda row: row["run_at"]):
        new_rows = [
            row | {"ingested_at": run_at, "source": feed.source}
            for row in run_rows
            if get_key(row) not in existing_keys
        ]
        if feed.table.name == "weather":
            new_rows = list({get_key(row): row for row in reversed(new_rows)}.values())
        inserted += [
            {name: row[name] for name in feed.table.schema} for row in new_rows
        ]
        existing_keys |= set(map(get_key, new_rows))
    return inserted, rejected


def expected_prediction(
    model: Record, row: Record, known_features: Sequence[str]
) -> float:
    """Return a saved model's expected prediction for a row, conditioned on the known features only."""
    nodes = {(node["tree"], node["node"]): node for node in model["nodes"]}

    def expectation(node: Record) -> float:
        if node["feature"] is None:
            return node["leaf_value"]
        left, right = (
            nodes[node["tree"], node[side]] for side in ("left_node", "right_node")
        )
        if node["feature"] not in known_features:
            return (
                left["cover"] * expectation(left) + right["cover"] * expectation(right)
            ) / node["cover"]
        value = row[node["feature"]]
        return expectation(
            left
            if (node["missing_left"] if value is None else value <= node["threshold"])
            else right
        )

    return model["base_value"] + sum(
        expectation(node) for node in nodes.values() if node["node"] == 0
    )


def shapley_value(
    model: Record, row: Record, features: Sequence[str], feature: str
) -> float:
    """Compute a feature's exact Shapley value by enumerating all subsets of the other features."""
    other_features = [name for name in features if name != feature]
    return sum(
        (
            expected_prediction(model, row, [*subset, feature])
            - expected_prediction(model, row, subset)
        )
        / math.comb(len(other_features), size)
        for size in range(len(features))
        for subset in combinations(other_features, size)
    ) / len(features)
