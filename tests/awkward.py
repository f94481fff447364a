"""Edge-case input tables. All responses, requests and readings are synthetic test data."""

import json
import random
from datetime import datetime, timedelta

from busbar.schemas import MODEL_FEATURES, WEATHER_VARIABLES
from busbar.sources.load import LOAD_NAMESPACE
from tests.support import (
    Record,
    demand_row,
    generation_row,
    timestamp_at_hour,
    weather_row,
)

NAN, INFINITY = float("nan"), float("inf")
# Falls in the DST gap of the test session's time zone, which skips 02:00 on this date.
RUN_AT = datetime(2024, 3, 10, 2, 40)
FIRST_HOUR = 57 * 24

# Deliberately malformed or unusual JSON.
NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"{}"',
    "[{}]",
    "{",
    "{} x",
    "{}{}",
    "{},{}",
    "{}]",
    "<html/>",
]
NONSTANDARD_JSON_OBJECTS = [
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 1,}',
    '{"a": 01}',
    '{"a": "\t"}',
    '{"a": "\\q"}',
    '{"a": 1 /**/}',
]
EDGE_CASE_VALUES = [
    "9120",
    9120,
    91.5,
    " 7 ",
    "+1.5e3",
    ".5",
    "5.",
    "-3",
    0,
    "",
    "n/a",
    "NaN",
    "1e999",
    "1,200",
    "5d",
    "7\n",
]
EDGE_CASE_VALUES += [None, True, [1], {"value": 1}]


def _make_responses(
    payloads: list, series_col: str, series_values: list[str], **extra_cols: list
) -> list[Record]:
    """Build response records, assigned round-robin to three overlapping runs."""
    return [
        {
            "payload_id": i,
            "run_at": RUN_AT + timedelta(days=-i % 3),
            "days_back": (2, 8, 30, 7)[i % 4],
        }
        | {"payload": payload, series_col: series_values[i % len(series_values)]}
        | {column: choices[i % len(choices)] for column, choices in extra_cols.items()}
        for i, payload in enumerate(payloads)
    ]


def make_grid_responses() -> list[Record]:
    def record(
        period: object = "2024-03-10T02", value: object = 1, **overrides: object
    ) -> dict:
        return {
            "period": period,
            "respondent": "CAL",
            "type": "D",
            "fueltype": "SUN",
            "value": value,
        } | overrides

    def response(*records: object) -> str:
        return json.dumps({"response": {"total": 1, "data": list(records)}}, indent=1)

    edge_cases = response(
        *(
            record(f"2024-03-{9 + n // 24:02}T{n % 24:02}", v)
            for n, v in enumerate(EDGE_CASE_VALUES)
        )
    )
    duplicates = response(
        record("2024-04-01T00", 5),
        record("2024-04-01T00", 4),
        record("2024-04-01T00", 4),
    )
    bad_periods = [
        "2024-02-30T06",
        "2024-03-05T24",
        "2024-3-5T6",
        "2024-03-05T06:00",
        "2024-03-05",
        "",
        2024,
        {},
    ]
    payloads = [
        *[edge_cases, duplicates] * 4,
        response(
            record(None),
            {"value": 3},
            record(type="DF", fueltype="sun"),
            record(type=None, fueltype=None),
        ),
        response(
            record(respondent="TEX"),
            record(respondent=None),
            record("2023-01-01T00"),
            record("2024-03-08T02"),
        ),
        response(5, None, "text", [record(value=8)], record("2024-04-02T00", 6)),
        *(response(record(), record(period, type="other")) for period in bad_periods),
        *(
            json.dumps({"response": shape})
            for shape in (None, "text", [], {"data": []}, {"data": record()})
        ),
        '{"error": {"code": 429}}',
        '\n {"response": {"data": [{"period": "2024-04-03T00", "type": "D", "value": 1, "value": 2}]}}\n',
        edge_cases[:-9],
        edge_cases + "}",
        *NON_OBJECT_PAYLOADS,
        *NONSTANDARD_JSON_OBJECTS,
    ]
    return _make_responses(payloads, "region", ["CAL"] * 4 + ["cal"])


def make_weather_responses() -> list[Record]:
    def response(times: object, **arrays: object) -> str:
        return json.dumps({"timezone": 'U"TC\\', "hourly": {"time": times, **arrays}})

    days = [
        f"{RUN_AT + timedelta(days=offset):%Y-%m-%dT%H:%M}" for offset in range(-32, 7)
    ]
    dupes = ["2024-04-01T00:00", "2024-04-01T00:00"]
    payloads = [
        *(response(days, temperature_2m=[i] * len(days)) for i in range(30)),
        response(
            [*dupes, None, *dupes],
            temperature_2m=[1, 2.5, 3, "4", None],
            cloud_cover=[True, [1], 0, {"a": ""}, 1e2],
        ),
        response(
            dupes, units="[1]", extra=[1, 2], precipitation="[1, 2]", cloud_cover=5
        ),
        response(dupes, temperature_2m=[1]),
        response(dupes, extra=[1, 2, 3]),
        response([], temperature_2m=[1]),
        *(
            response([time])
            for time in (
                "soon",
                "2024-04-01T00",
                "2024-04-01T00:60",
                "2024-04-01T00:00Z",
                5,
            )
        ),
        *(
            response(times, temperature_2m=[1], cloud_cover=[])
            for times in (None, '["2024-04-01T00:00"]')
        ),
        *(
            json.dumps({"hourly": shape})
            for shape in ({}, None, [], '{"time": ["2024-04-01T00:00"]}')
        ),
        '{"hourly": {"time": ["2024-04-02T00:00"], "cloud_cover": [1], "cloud_cover": [2]}}',
        *NON_OBJECT_PAYLOADS,
        *NONSTANDARD_JSON_OBJECTS,
    ]
    responses = _make_responses(
        payloads, "region", ["CAL"], endpoint=["forecast", "archive"] * 2 + ["archive"]
    )
    locations = [
        ("cal", None, None),
        ("SEA", 0.0, 0.0),
        ("SEA", 1.0, None),
        ("CAL", None, 2.0),
        ("CAL", 3.0, 4.0),
    ]
    return responses + [
        responses[0]
        | {"payload_id": 1000 + i, "region": region, "lat": lat, "lon": lon}
        for i, (region, lat, lon) in enumerate(locations)
    ]


def make_load_responses() -> list[Record]:
    def tag(name: str, content: object) -> str:
        return "" if content is None else f"<{name}>{content}</{name}>"

    def period(
        *points: tuple,
        start: str | None = "2024-03-10T01:30Z",
        resolution: str | None = "PT15M",
    ) -> str:
        points_xml = "\n".join(
            tag("Point", tag("position", pos) + tag("quantity", value))
            for pos, value in points
        )
        return tag(
            "Period",
            tag("timeInterval", tag("start", start))
            + tag("resolution", resolution)
            + points_xml,
        )

    def document(*series: str, namespace: str = LOAD_NAMESPACE) -> str:
        body = "".join(tag("TimeSeries", content) for content in series)
        return f'<?xml version="1.0" encoding="UTF-8"?>\n<Document xmlns="{namespace}">{body}</Document>'

    valid = period(
        (5, " 7.5\n"),
        (" 1 ", "1e3"),
        (2, None),
        (3, ""),
        (4, " "),
        (0, -2),
        (5, "<![CDATA[8]]>"),
    )
    plain = period(
        (5, " 7.5\n"), ("\t1 ", "1e3"), (2, None), (3, ""), (4, " "), (0, -2)
    )
    metadata = '<mRID>1</mRID>\n<domain.mRID codingScheme="A01">10Y-1</domain.mRID><Kind><code>B16</code></Kind>'
    prefixed = (
        tag("TimeSeries", period((9, 9))).replace("<", "<l:").replace("<l:/", "</l:")
    )
    payloads = [
        *[document(valid)] * 8,
        document(
            period((11, 1)) + period((12, "bad")),
            "",
            period((1, "bad"), start=None),
            period(resolution=None),
        ),
        document(valid, namespace="urn:example:other"),
        document(
            period((1, "bad")).replace("<Period>", '<Period xmlns="urn:example:other">')
            + period((13, 4))
        ),
        f'<Document xmlns:l="{LOAD_NAMESPACE}"><Wrapper>{prefixed}</Wrapper></Document>',
        *(
            document(valid, period(resolution=text))
            for text in ("PT1H", "PT1.5M", "PTM", "")
        ),
        *(
            document(valid, period(start=text))
            for text in ("2024-03-10T01:30", "2024-02-30T00:00Z", "")
        ),
        *(
            document(period(point))
            for point in ((None, None), ("1.0", 1), (1, "n/e"), (1, "NaN"), (10**30, 1))
        ),
        *(
            document(plain),
            document(metadata + plain + period((1, "bad"))),
            document(plain)[:-5],
            document(plain) + "x",
        ),
        *(
            document(plain.replace("<quantity></quantity>", text))
            for text in ("<quantity/>", tag("quantity", 1) * 2)
        ),
        *(
            document(),
            document(""),
            document(period()),
            document("<Period></Period>" + plain),
        ),
        document(plain.replace("<resolution>PT15M</resolution>", "<resolution/>")),
        document(period((1, 1), start=" ")),
        document(valid)[:-5],
        document(valid) + "<more/>",
        *[None, "", " ", "{}"] * 2,
    ]
    responses = _make_responses(payloads, "country", ["DE"])
    return responses + [responses[0] | {"payload_id": 1000, "country": "de"}]


def make_request_body(**overrides: object) -> str:
    return json.dumps(
        {"features": dict.fromkeys(reversed(MODEL_FEATURES), 1.0) | overrides}
    )


def _make_score_requests(rng: random.Random) -> list[Record]:
    bodies = [
        make_request_body(**{name: rng.uniform(-5, 2000) for name in MODEL_FEATURES})
        for _ in range(20)
    ]
    bodies += [
        make_request_body(hour_of_day=value)
        for value in [*EDGE_CASE_VALUES, "true", False, -0.5]
    ]
    bodies += [
        make_request_body(zone=1),
        '{"features": {}}',
        '{"features": "{}"}',
        '{"features": {}, "id": 1}',
    ]
    bodies += NON_OBJECT_PAYLOADS
    requests = [
        {"request_id": i, "received_at": timestamp_at_hour(i * 40), "body": body}
        for i, body in enumerate(bodies)
    ]
    return requests + requests[::7]


def make_random_model(
    rng: random.Random, features: list[str], trees: int = 4, **overrides: object
) -> Record:
    """Build a saved model record with unbalanced trees, features repeated along a path, and shuffled nodes."""
    null_fields = dict.fromkeys(
        (
            "feature",
            "threshold",
            "left_node",
            "right_node",
            "missing_left",
            "leaf_value",
        )
    )
    nodes = []

    def build_subtree(tree_id: int, node_id: int, cover: int, depth: int) -> None:
        node = null_fields | {"tree": tree_id, "node": node_id, "cover": cover}
        if depth == 0 or cover < 2:
            nodes.append(node | {"leaf_value": rng.randint(-800, 800) / 8})
            return
        split = {
            "feature": rng.choice(features),
            "threshold": rng.choice([0.0, 1.0, 10.0, 50.0, 1000.0]),
        }
        children = {
            "left_node": 2 * node_id + 1,
            "right_node": 2 * node_id + 2,
            "missing_left": rng.random() < 0.5,
        }
        nodes.append(node | split | children)
        left_cover = rng.randint(1, cover - 1)
        build_subtree(tree_id, 2 * node_id + 1, left_cover, depth - 1)
        build_subtree(
            tree_id, 2 * node_id + 2, cover - left_cover, rng.randint(0, depth - 1)
        )

    for tree_id in range(trees):
        build_subtree(tree_id, 0, 1000, min(2 * tree_id, 6))
    rng.shuffle(nodes)
    defaults = {
        "model_uri": "model",
        "model_type": "depth_limited",
        "created_at": RUN_AT,
        "base_value": 1000.0,
    }
    return defaults | {"nodes": nodes} | overrides


def _make_readings(rng: random.Random) -> dict[str, list[Record]]:
    """Build skewed readings: TEX has 15-minute data and half the rows, NY is constant, NE and NW are short series."""
    series_lengths = {"TEX": 1100, "CAL": 320, "cal": 230, "Ø '${x}\\": 200}
    demand = [
        demand_row(FIRST_HOUR + n, 0.1, region)
        for region, count in (("NY", 300), ("NE", 168), ("NW", 169))
        for n in range(count)
    ]
    generation, weather = [], []
    for region, count in series_lengths.items():
        for hour in (
            FIRST_HOUR + n / (4 if region == "TEX" else 1) for n in range(count)
        ):
            for _ in range(rng.choice([0] + [1] * 20 + [2, 3])):
                ingested_at = timestamp_at_hour(
                    hour // 24 * 24 + rng.choice([24, 24, 48, 200])
                )
                metadata = {"ingested_at": ingested_at, "source": rng.choice("ab")}
                value = rng.choice(
                    [rng.randint(3200, 4800) / 4] * 40
                    + [2000, 30, None, "n/a", "0", " 1e3 "]
                )
                demand.append(demand_row(hour, value, region, **metadata))
                for fuel in rng.sample(
                    [
                        "SUN",
                        "WND",
                        "NG",
                        "COL",
                        "WAT",
                        " sun",
                        "géo",
                        "OTH\t",
                        "",
                        None,
                    ],
                    3,
                ):
                    value = rng.choice(
                        [rng.randint(0, 2000) / 4] * 9
                        + [None, NAN, INFINITY, -100, -100.25, 0]
                    )
                    generation += [
                        generation_row(hour, fuel, value, region, **metadata)
                    ] * (region != "cal")
                measurements = {
                    name: rng.randint(0, 240) / 4 for name in WEATHER_VARIABLES
                }
                measurements[rng.choice(WEATHER_VARIABLES)] = rng.choice(
                    [None, NAN, -INFINITY, -50, -1, 100, 200, 250]
                )
                weather.append(weather_row(hour, region, **measurements, **metadata))
    null_keys = [(None, "CAL"), (FIRST_HOUR, None), (None, None)] * 2
    return {
        "bronze_demand": demand
        + [demand_row(hour, 5, region) for hour, region in null_keys],
        "bronze_generation": generation
        + [generation_row(hour, "NG", 5, region) for hour, region in null_keys],
        "bronze_weather": weather
        + [weather_row(hour, region) for hour, region in null_keys],
    }


def make_edge_case_tables() -> dict[str, list[Record]]:
    rng = random.Random(7)
    features = [
        "demand_lag_1h",
        "temperature_2m",
        "renewable_pct",
        "hour_of_day",
        "demand_vs_roll_mean",
    ]
    load_rows = [
        {
            "timestamp": rng.choice([None, timestamp_at_hour(1), RUN_AT]),
            "ingested_at": RUN_AT,
            "source": "test",
        }
        | {
            "country": rng.choice([None, "DE", "de", "Å", "😀", "ａ"]),
            "load_mw": rng.choice([None, NAN, 0.0, 5.0]),
        }
        for _ in range(200)
    ]
    return _make_readings(rng) | {
        "bronze_load": load_rows + load_rows[:1] * 100,
        "demand_payloads": make_grid_responses(),
        "generation_payloads": make_grid_responses(),
        "weather_payloads": make_weather_responses(),
        "load_payloads": make_load_responses(),
        "grid_regions": [{"region": "CAL", "lat": 36.0, "lon": -119.0}],
        "load_areas": [{"country": "DE", "area_code": "area-1"}],
        "emission_factors": [
            {"fuel_type": fuel, "gco2_per_kwh": factor}
            for fuel, factor in (("SUN", 0.0), ("NG", 400.0), ("COL", 900.0))
        ],
        "score_requests": _make_score_requests(rng),
        "saved_models": [
            make_random_model(rng, features, model_uri="b"),
            make_random_model(rng, features, model_uri="a", model_type="leaf_limited"),
            make_random_model(
                rng, features, trees=1, model_uri="c", created_at=timestamp_at_hour(0)
            ),
        ],
    }
