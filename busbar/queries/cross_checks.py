"""Reference DuckDB SQL that the tests use to verify query results.

Each file in `sql/` is one SELECT over the input tables. A `-- uses: a, b` line declares dependencies on other
files, which become CTEs of the same name. Doubles are rounded via their decimal strings to match Spark.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a statement and its transitive dependencies, keyed by name in topological order."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            statements |= _resolve_dependencies(dependency)
    return statements | {name: sql}


def build_duckdb_sql(name: str) -> str:
    """Build a self-contained query over the input tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
