"""Parse and validate scoring requests: JSON bodies of the form `{"features": {<name>: <number>, ...}}`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from busbar.functions.json_text import (
    is_json_object,
    get_member,
    object_members,
    tag_strings,
    untag_string,
)
from busbar.functions.literals import array_literal, text_literal
from busbar.functions.numbers import parse_decimal
from busbar.operators.frames import evaluate_once
from busbar.schemas import INTEGER_FEATURES, MODEL_FEATURES

STATUS_ACCEPTED = "ok"


def _numeric_string_sql(value: str) -> str:
    """Build SQL that converts a tagged JSON number, boolean or numeric string to a finite number as a string."""
    text = f"coalesce({untag_string(value)}, {value})"
    numeric_text = f"IF({parse_decimal(text)} IS NULL, NULL, {text})"
    return f"CASE {value} WHEN 'true' THEN '1' WHEN 'false' THEN '0' ELSE {numeric_text} END"


def _last_value_sql(name: str) -> str:
    """Build SQL that looks up a feature value by name in the parallel arrays `names` and `numbers`."""
    return f"get(numbers, CAST(array_position(names, {name}) AS INT) - 1)"


def check_requests(
    request_log: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return one row per request with its `status`, `missing` and `extra` feature names, and `inputs` as strings.

    The first matching status applies: 'malformed' (not a single JSON object), 'bad_fields' (the top level
    holds anything other than a `features` object), 'bad_value', 'feature_mismatch', otherwise 'ok'.
    """
    top_level = f"from_json({tag_strings('body')}, 'map<string,string>')"
    parsed = evaluate_once(
        request_log.distinct(),
        fields=f"IF({is_json_object('body')}, {top_level}, NULL)",
    )
    parsed = evaluate_once(
        parsed, sent=object_members(get_member("fields", "features"))
    )
    # Reverse the arrays so that a duplicate key resolves to its last value.
    parsed = evaluate_once(
        parsed,
        names=f"reverse(transform(map_keys(sent), name -> {untag_string('name')}))",
        numbers=f"reverse(transform(map_values(sent), value -> {_numeric_string_sql('value')}))",
    )

    required = array_literal(features)
    parsed = evaluate_once(
        parsed,
        missing=f"sort_array(array_except({required}, names))",
        extra=f"sort_array(array_except(names, {required}))",
    )
    has_unexpected_field = (
        f"exists(map_keys(fields), name -> {untag_string('name')} != 'features')"
    )
    non_numeric_features = "filter(names, (name, place) -> numbers[place] IS NULL)"
    status = f"""CASE
        WHEN fields IS NULL THEN 'malformed'
        WHEN names IS NULL OR {has_unexpected_field} THEN 'bad_fields'
        WHEN exists({non_numeric_features}, name -> {_last_value_sql('name')} IS NULL) THEN 'bad_value'
        WHEN array_size(missing) + array_size(extra) > 0 THEN 'feature_mismatch'
        ELSE '{STATUS_ACCEPTED}' END"""
    inputs = (
        f"array({', '.join(_last_value_sql(text_literal(name)) for name in features)})"
    )
    validated = evaluate_once(parsed, status=status, inputs=inputs)
    return validated.select(
        *request_log.columns, "status", "missing", "extra", "inputs"
    )


def to_model_inputs(
    validated: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return accepted requests with one typed column per feature.

    Integer features are truncated toward zero and clamped to the 64-bit range.
    """

    def cast_feature_sql(name: str, text: str) -> str:
        if name not in INTEGER_FEATURES:
            return f"DOUBLE({text})"
        truncated = (
            f"IF(DOUBLE({text}) < 0, ceil(DOUBLE({text})), floor(DOUBLE({text})))"
        )
        return f"coalesce(try_cast({text} AS BIGINT), {truncated})"

    columns = (
        f"{cast_feature_sql(name, f'inputs[{index}]')} AS {name}"
        for index, name in enumerate(features)
    )
    return validated.where(f"status = '{STATUS_ACCEPTED}'").selectExpr(
        "request_id", "received_at", *columns
    )
