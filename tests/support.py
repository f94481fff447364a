"""Helpers for building small test inputs and comparing results."""

import inspect
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from busbar.queries.cross_checks import build_duckdb_sql
from busbar.schemas import WEATHER_VARIABLES, to_ddl
from busbar.sources.inputs import SCHEMAS

Record = dict[str, Any]

START_TIME = datetime(2024, 1, 1)
INGESTED_AT = datetime(2024, 6, 1)
MILD_WEATHER = dict(
    zip(WEATHER_VARIABLES, (10.0, 9.0, 100.0, 6.0, 180.0, 50.0, 0.0, 60.0))
)


def timestamp_at_hour(hour_offset: float) -> datetime:
    return START_TIME + timedelta(hours=hour_offset)


def demand_row(
    hour_offset: float | None,
    value: object,
    region: str | None = "CAL",
    **overrides: Any,
) -> Record:
    text = None if value is None else str(value)
    return _bronze_row(hour_offset, region) | {"demand_mwh": text} | overrides


def generation_row(
    hour_offset: float | None,
    fuel: str | None,
    value: float | None,
    region: str = "CAL",
    **overrides: Any,
) -> Record:
    return (
        _bronze_row(hour_offset, region)
        | {"fuel_type": fuel, "generation_mwh": value}
        | overrides
    )


def weather_row(
    hour_offset: float | None, region: str | None = "CAL", **overrides: Any
) -> Record:
    return _bronze_row(hour_offset, region) | MILD_WEATHER | overrides


def _bronze_row(hour_offset: float | None, region: str | None) -> Record:
    return {
        "timestamp": None if hour_offset is None else timestamp_at_hour(hour_offset),
        "region": region,
        "ingested_at": INGESTED_AT,
        "source": "test",
    }


def append_input_file(data_dir: Path | str, table: str, rows: Sequence[Record]) -> None:
    """Append rows to an input table as a new Parquet file, creating the table if needed."""
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(SCHEMAS[table])))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        path / f"part-{len(list(path.iterdir())):03}.parquet",
    )


def write_inputs(data_dir: Path, **tables: Sequence[Record]) -> str:
    """Write all input tables and return the directory path. Tables that are not provided are written empty."""
    for table in SCHEMAS:
        append_input_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def read_input(data_dir: Path | str, table: str) -> list[Record]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def run_reference_query(data_dir: Path | str, query: str) -> list[Record]:
    """Run a cross-check SQL query in DuckDB against the tables in an input directory."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(build_duckdb_sql(query)).to_arrow_table().to_pylist()


def to_records(rows: DataFrame | Iterable[Record]) -> list[Record]:
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def values(rows: DataFrame | Iterable[Record], *columns: str) -> list:
    """Return the sorted values of a single column, or sorted tuples for multiple columns."""
    selected = sorted(
        (tuple(row[name] for name in columns) for row in to_records(rows)),
        key=_sort_key,
    )
    return [row[0] for row in selected] if len(columns) == 1 else selected


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: Iterable) -> tuple:
    return tuple(
        (cell is None, float(f"{cell:.7g}") if isinstance(cell, float) else cell)
        for cell in row
    )


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Record], expected: DataFrame | Iterable[Mapping]
) -> None:
    """Assert that rows match in any order, tolerating floating-point error caused by summation order."""
    actual, expected = to_records(actual), to_records(expected)
    assert len(actual) == len(expected)
    if not expected:
        return
    assert set(actual[0]) == set(expected[0])
    float_columns = {
        name
        for row in expected
        for name, cell in row.items()
        if isinstance(cell, float)
    }
    array_columns = {
        name for row in expected for name, cell in row.items() if isinstance(cell, list)
    }
    sort_columns = sorted(
        set(expected[0]) - array_columns, key=lambda name: (name in float_columns, name)
    )

    def sort_rows(rows: list[Record]) -> list[Record]:
        return sorted(
            rows, key=lambda row: _sort_key(row[name] for name in sort_columns)
        )

    differences = [
        f"{name}: {actual_row[name]!r} instead of {expected_row[name]!r} in {expected_row}"
        for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected))
        for name in expected_row
        if not _values_match(actual_row[name], expected_row[name])
    ]
    assert not differences, f"{len(differences)} cells differ:\n" + "\n".join(
        differences[:5]
    )
