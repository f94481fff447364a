"""Column lists and declared schemas for all input and output tables.

All timestamps are UTC and typed `timestamp_ntz`, so results do not depend on the session time zone.
"""

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string accepted by Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def _fields_of_type(names: Iterable[str], data_type: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


READING_KEY = ("region", "timestamp")
TARGET = "demand_mwh"
PREDICTION = "predicted_demand_mwh"

# Hourly variables requested from the weather API.
WEATHER_VARIABLES = (
    "temperature_2m",
    "apparent_temperature",
    "shortwave_radiation",
    "wind_speed_10m",
    "wind_direction_10m",
    "cloud_cover",
    "precipitation",
    "relative_humidity_2m",
)

# Grid regions that have an indicator column in the gold table.
FLAGGED_REGIONS = ("CAL", "TEX", "NY", "NE", "MIDW", "NW")

CALENDAR_PARTS = ("hour_of_day", "day_of_week", "month_of_year")
INTEGER_FEATURES = (*CALENDAR_PARTS, "is_weekend", "is_peak_hour")
CYCLICAL_FEATURES = ("hour_sin", "hour_cos", "month_sin", "month_cos")
CALENDAR_FEATURES = (*INTEGER_FEATURES, *CYCLICAL_FEATURES)
REGION_FLAGS = tuple(f"region_{region}" for region in FLAGGED_REGIONS)
LAG_FEATURES = (
    "demand_lag_1h",
    "demand_lag_24h",
    "demand_lag_168h",
    "renewable_lag_24h",
    "renewable_lag_168h",
)
ROLLING_FEATURES = (
    "demand_roll_mean_6h",
    "demand_roll_mean_24h",
    "demand_roll_mean_168h",
    "demand_roll_std_6h",
    "demand_roll_std_24h",
    "demand_roll_max_24h",
    "temp_roll_mean_24h",
    "temp_roll_mean_168h",
)
INTERACTION_FEATURES = (
    "temp_x_hour",
    "heating_degrees",
    "cooling_degrees",
    "demand_vs_roll_mean",
    "wind_power_potential",
    "effective_solar",
)
GENERATION_FEATURES = (
    "total_gen_mwh",
    "renewable_gen_mwh",
    "renewable_pct",
    "solar_gen_mwh",
    "wind_gen_mwh",
    "gas_gen_mwh",
    "coal_gen_mwh",
)

# Input features of the demand model, in signature order.
MODEL_FEATURES = (
    "demand_lag_1h",
    "demand_lag_24h",
    "demand_lag_168h",
    "renewable_lag_24h",
    "demand_roll_mean_24h",
    "demand_roll_std_24h",
    "demand_roll_mean_168h",
    "demand_roll_max_24h",
    "hour_of_day",
    "day_of_week",
    "month_of_year",
    "is_weekend",
    "is_peak_hour",
    "hour_sin",
    "hour_cos",
    "month_sin",
    "month_cos",
    "temperature_2m",
    "heating_degrees",
    "cooling_degrees",
    "temp_x_hour",
    "wind_speed_10m",
    "shortwave_radiation",
    "cloud_cover",
    "precipitation",
    "relative_humidity_2m",
    "renewable_pct",
    "demand_vs_roll_mean",
    "wind_power_potential",
    "effective_solar",
)

_READING_FIELDS = {"timestamp": "timestamp_ntz", "region": "string"}
_LINEAGE_FIELDS = {"ingested_at": "timestamp_ntz", "source": "string"}
_RESPONSE_FIELDS = {
    "payload_id": "bigint",
    "run_at": "timestamp_ntz",
    "days_back": "int",
    "payload": "string",
}
_CALENDAR_FIELDS = _fields_of_type(CALENDAR_PARTS, "int")
_WEATHER_FIELDS = _fields_of_type(WEATHER_VARIABLES, "double")
_WEATHER_CATEGORY_FIELDS = {"wind_category": "string", "is_sunny": "int"}

WEATHER_FEATURES = (*_WEATHER_FIELDS, *_WEATHER_CATEGORY_FIELDS)

GRID_PAYLOADS = {**_RESPONSE_FIELDS, "region": "string"}
WEATHER_PAYLOADS = {
    **_RESPONSE_FIELDS,
    "region": "string",
    "lat": "double",
    "lon": "double",
    "endpoint": "string",
}
LOAD_PAYLOADS = {**_RESPONSE_FIELDS, "country": "string"}
GRID_REGIONS = {"region": "string", "lat": "double", "lon": "double"}
LOAD_AREAS = {"country": "string", "area_code": "string"}
EMISSION_FACTORS = {"fuel_type": "string", "gco2_per_kwh": "double"}

BRONZE_DEMAND = {**_READING_FIELDS, "demand_mwh": "string", **_LINEAGE_FIELDS}
BRONZE_GENERATION = {
    **_READING_FIELDS,
    "fuel_type": "string",
    "generation_mwh": "double",
    **_LINEAGE_FIELDS,
}
BRONZE_WEATHER = {**_READING_FIELDS, **_WEATHER_FIELDS, **_LINEAGE_FIELDS}
BRONZE_LOAD = {
    "timestamp": "timestamp_ntz",
    "country": "string",
    "load_mw": "double",
    **_LINEAGE_FIELDS,
}
QUARANTINE = {
    "table_name": "string",
    "payload_id": "bigint",
    "run_at": "timestamp_ntz",
    "series": "string",
    "reason": "string",
    "payload": "string",
}

SILVER_DEMAND = {
    **_READING_FIELDS,
    "demand_mwh": "double",
    **_LINEAGE_FIELDS,
    **_CALENDAR_FIELDS,
}
SILVER_GENERATION = {**BRONZE_GENERATION, "is_renewable": "int", **_CALENDAR_FIELDS}
SILVER_WEATHER = {**BRONZE_WEATHER, **_WEATHER_CATEGORY_FIELDS, **_CALENDAR_FIELDS}
DEMAND_DAYS = {"region": "string", "date": "date", "row_count": "bigint"}
WEATHER_COUNTS = {
    "date": "date",
    "variable": "string",
    "value": "double",
    "frequency": "bigint",
}

FUEL_MIX = {**_READING_FIELDS, **_fields_of_type(GENERATION_FEATURES, "double")}
GOLD_FEATURES = {
    **_READING_FIELDS,
    **_fields_of_type(
        ("demand_mwh", "demand_log", *LAG_FEATURES, *ROLLING_FEATURES), "double"
    ),
    **_fields_of_type(INTEGER_FEATURES, "int"),
    **_fields_of_type(CYCLICAL_FEATURES, "double"),
    **_WEATHER_FIELDS,
    **_WEATHER_CATEGORY_FIELDS,
    **_fields_of_type((*INTERACTION_FEATURES, *GENERATION_FEATURES), "double"),
    **_fields_of_type(REGION_FLAGS, "int"),
}
# Default input schema for saved demand models that have no signature.
MODEL_SIGNATURE = {name: GOLD_FEATURES[name] for name in MODEL_FEATURES}
SPIKE_ALERTS = {
    **_READING_FIELDS,
    **_fields_of_type(
        ("demand_mwh", "demand_roll_mean_24h", "demand_vs_roll_mean"), "double"
    ),
    "withdrawn": "boolean",
}

_REQUEST_FIELDS = {"request_id": "bigint", "received_at": "timestamp_ntz"}
SCORE_REQUESTS = {**_REQUEST_FIELDS, "body": "string"}
REQUEST_PREDICTIONS = {
    **_REQUEST_FIELDS,
    "model_name": "string",
    "model_uri": "string",
    PREDICTION: "double",
}
REFUSED_REQUESTS = {
    **_REQUEST_FIELDS,
    "status": "string",
    "missing": "array<string>",
    "extra": "array<string>",
    "body": "string",
}

TREE_NODE = {
    "tree": "int",
    "node": "int",
    "feature": "string",
    "threshold": "double",
    "left_node": "int",
    "right_node": "int",
    "missing_left": "boolean",
    "leaf_value": "double",
    "cover": "bigint",
}
SAVED_MODELS = {
    "model_uri": "string",
    "model_type": "string",
    "created_at": "timestamp_ntz",
    "base_value": "double",
    "nodes": f"array<struct<{to_ddl(TREE_NODE)}>>",
}
