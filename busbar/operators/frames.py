"""Small helpers for composing DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busbar.schemas import Schema


def with_formulas(rows: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from a mapping of column names to SQL expressions."""
    return rows.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def coerce_types(rows: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the columns of `schema`, in schema order. Values that fail to cast become null."""
    return rows.selectExpr(
        *(
            f"try_cast(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def evaluate_once(rows: DataFrame, **exprs: str) -> DataFrame:
    """Add columns like `with_formulas`, but evaluate expensive expressions, such as document parsing, only once.

    Predicate pushdown inlines a projected expression into every filter that uses it. Spark cannot push a filter
    below the generator that produces its column, so the results are passed through a single-row generator.
    """
    computed_df = with_formulas(rows, exprs)
    struct_fields = ", ".join(f"`{name}` AS `_once_{name}`" for name in exprs)
    columns = (
        f"`_once_{name}` AS `{name}`" if name in exprs else f"`{name}`"
        for name in computed_df.columns
    )
    return computed_df.selectExpr(
        "*", f"inline(array(struct({struct_fields})))"
    ).selectExpr(*columns)


def summarize(
    rows: DataFrame, group_cols: Sequence[str], **aggregates: str
) -> DataFrame:
    """Group by `group_cols` and compute the named SQL aggregates."""
    return rows.groupBy(*group_cols).agg(
        *(F.expr(f"{expr} AS `{name}`") for name, expr in aggregates.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a `label_col` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def unpivot_columns(
    rows: DataFrame, columns: Sequence[str], label_col: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format, with names in `label_col` and values in `value`. Nulls are kept."""
    numeric_df = rows.selectExpr(
        *id_cols, *(f"CAST(`{name}` AS DOUBLE) AS `{name}`" for name in columns)
    )
    return numeric_df.unpivot(list(id_cols), list(columns), label_col, "value")


def fill_missing_groups(
    stats_df: DataFrame, label_col: str, groups: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Add a row for each of `groups` missing from `stats_df`, with 0 in the `counts` columns and null elsewhere."""
    groups_df = stats_df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(groups))).alias(label_col)
    )
    return groups_df.join(stats_df, label_col, "left").fillna(0, subset=list(counts))
