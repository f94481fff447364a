"""Exact quantiles, histograms and distribution distances, computed from value counts.

Spark's built-in `percentile` holds all distinct values of a group in one task's memory. This module instead
counts the values in a single pass over the input, then ranks them with `running_totals`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busbar.operators.frames import (
    unpivot_columns,
    fill_missing_groups,
    summarize,
    with_formulas,
)
from busbar.operators.ordering import running_totals
from busbar.runtime import store

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# Tukey's rule: outliers lie more than this many interquartile ranges below Q1 or above Q3.
FENCE_FACTOR = 1.5
# Limits the relative rank error of approximate quantiles to 0.1%.
SKETCH_ACCURACY = 1000


def value_counts(df: DataFrame, group_col: str, column: str = "value") -> DataFrame:
    """Count the `frequency` of each non-null `value` per group and materialize the result for reuse."""
    values_df = df.select(group_col, F.col(column).alias("value")).where(
        "value IS NOT NULL"
    )
    return store(
        summarize(values_df, [group_col, "value"], frequency="count(*)"), "frequencies"
    )


def column_value_counts(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str = "feature",
    known: DataFrame | None = None,
) -> DataFrame:
    """Compute `value_counts` for several columns at once, with one group per column.

    To avoid recounting, pass as `known` an earlier result for the same data that covers at least these columns.
    """
    if known is not None:
        return known.where(F.col(label_col).isin(list(columns)))
    return value_counts(unpivot_columns(df, columns, label_col), label_col)


def _value_at_rank(rank: str) -> str:
    return f"min(IF(running_frequency >= {rank}, value, NULL))"


def _interpolate_quantile(probability: float) -> str:
    rank = f"(1 + {probability}D * (total_frequency - 1))"
    lower = _value_at_rank(f"floor({rank})")
    upper = _value_at_rank(f"ceil({rank})")
    return f"{lower} + max({rank} - floor({rank})) * ({upper} - {lower})"


def quantiles(
    counts_df: DataFrame, group_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles per group, interpolating linearly between adjacent values."""
    ranked_df = running_totals(counts_df, [group_col], ["value"], ["frequency"])
    return summarize(
        ranked_df,
        [group_col],
        **{name: _interpolate_quantile(p) for name, p in probabilities.items()},
    )


def lower_medians(counts_df: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's `median` without interpolation, using the lower middle value for even counts."""
    ranked_df = running_totals(counts_df, [group_col], ["value"], ["frequency"])
    return summarize(
        ranked_df, [group_col], median=_value_at_rank("(total_frequency + 1) DIV 2")
    )


def describe(
    df: DataFrame,
    columns: Sequence[str],
    decimals: int = 2,
    known: DataFrame | None = None,
) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles, rounded half-even."""
    counts_df = column_value_counts(df, columns, known=known).selectExpr(
        "*", "value * frequency AS mass"
    )
    ranked_df = running_totals(counts_df, ["feature"], ["value"], ["frequency", "mass"])
    sum_squares = "sum(frequency * pow(value - total_mass / total_frequency, 2))"
    statistics = {
        "mean": "sum(mass) / sum(frequency)",
        "stddev": f"sqrt(try_divide({sum_squares}, sum(frequency) - 1))",
        "min_value": "min(value)",
        **{name: _interpolate_quantile(p) for name, p in QUARTILES.items()},
        "max_value": "max(value)",
    }
    stats_df = summarize(
        ranked_df,
        ["feature"],
        value_count="sum(frequency)",
        **{name: f"bround({expr}, {decimals})" for name, expr in statistics.items()},
    )
    return fill_missing_groups(stats_df, "feature", columns, counts=["value_count"])


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], label_col: str = "feature"
) -> DataFrame:
    """Compute each column's approximate quartiles and exact counts, min and max in one pass with bounded memory."""
    sketch_df = summarize(
        unpivot_columns(df, columns, label_col),
        [label_col],
        value_count="count(value)",
        null_count="count_if(value IS NULL)",
        min_value="min(value)",
        sketch=f"percentile_approx(value, array{tuple(QUARTILES.values())}, {SKETCH_ACCURACY})",
        max_value="max(value)",
    )
    quartiles = (f"sketch[{index}] AS {name}" for index, name in enumerate(QUARTILES))
    stats_df = sketch_df.selectExpr(
        label_col, "value_count", "null_count", "min_value", *quartiles, "max_value"
    )
    return fill_missing_groups(
        stats_df, label_col, columns, counts=["value_count", "null_count"]
    )


def histograms(
    counts_df: DataFrame, group_col: str, bins: Mapping[str | int, int]
) -> DataFrame:
    """Build an equal-width histogram over each group's range. `bins` maps each group to its number of bins.

    Empty bins are kept, and the last bin includes the maximum. A constant group gets a unit range around its value.
    """
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    num_bins = F.create_map(*(F.lit(item) for entry in bins.items() for item in entry))[
        F.col(group_col)
    ]
    filtered_df = counts_df.where(F.col(group_col).isin(list(bins)))
    ranges_df = summarize(
        filtered_df,
        [group_col],
        low=f"min(value) - {padding}",
        high=f"max(value) + {padding}",
    )
    ranges_df = ranges_df.withColumn("bins", num_bins)

    bin_expr = "CAST(least(floor(try_divide(value - low, high - low) * bins), bins - 1) AS INT) AS bin"
    # Safe to broadcast: there is at most one range per entry in `bins`.
    bins_df = filtered_df.join(F.broadcast(ranges_df), group_col).selectExpr(
        *ranges_df.columns, bin_expr, "frequency"
    )
    empty_df = ranges_df.selectExpr(
        "*", "explode(sequence(0, bins - 1)) AS bin", "0L AS frequency"
    )
    return summarize(
        bins_df.unionByName(empty_df),
        [*ranges_df.columns, "bin"],
        row_count="sum(frequency)",
    ).selectExpr(
        group_col,
        "bin",
        "low + (high - low) * bin / bins AS bin_start",
        "IF(bin = bins - 1, high, low + (high - low) * (bin + 1) / bins) AS bin_end",
        "row_count",
    )


def _fences(counts_df: DataFrame, factor: float) -> DataFrame:
    """Return one row of quartiles and Tukey fences from a single column's value counts."""
    quartiles_df = quantiles(
        counts_df, "feature", {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    margin = f"{factor}D * (q3 - q1)"
    return with_formulas(
        quartiles_df, {"lower_fence": f"q1 - {margin}", "upper_fence": f"q3 + {margin}"}
    )


def box_stats(
    df: DataFrame,
    column: str,
    factor: float = FENCE_FACTOR,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return one row with a column's quartiles, fences, whiskers and outlier percentage."""
    counts_df = column_value_counts(df, [column], known=known)
    fences_df = _fences(counts_df, factor)
    within_fences = "value BETWEEN lower_fence AND upper_fence"
    outlier_count = f"sum(IF({within_fences}, 0, frequency))"
    return summarize(
        counts_df.join(F.broadcast(fences_df), "feature"),
        [],
        total_rows="coalesce(sum(frequency), 0)",
        **{name: f"max({name})" for name in fences_df.columns if name != "feature"},
        whisker_low=f"min(IF({within_fences}, value, NULL))",
        whisker_high=f"max(IF({within_fences}, value, NULL))",
        outlier_count=f"coalesce({outlier_count}, 0)",
        outlier_pct=f"100D * {outlier_count} / sum(frequency)",
    )


def outlier_rows(
    df: DataFrame,
    column: str,
    factor: float = FENCE_FACTOR,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return the rows strictly outside the column's fences, labelled with their `side`. Scans `df` twice."""
    counts_df = column_value_counts(df, [column], known=known)
    fences = _fences(counts_df, factor).select("lower_fence", "upper_fence").first()
    lower, upper = fences or (None, None)
    is_low = F.col(column) < F.lit(lower)
    is_high = F.col(column) > F.lit(upper)
    return df.where(is_low | is_high).withColumn(
        "side", F.when(is_low, "low").otherwise("high")
    )


def ks_distances(
    first_df: DataFrame, second_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute both sample sizes and the exact two-sample Kolmogorov-Smirnov `distance` for each column."""

    def unpivot_sample(df: DataFrame, is_first: bool) -> DataFrame:
        indices = [str(index) for index in range(len(columns))]
        renamed_df = df.selectExpr(
            *(f"`{name}` AS `{index}`" for name, index in zip(columns, indices))
        )
        return unpivot_columns(renamed_df, indices, "feature").withColumn(
            "is_first", F.lit(is_first)
        )

    # Every value in both samples is hashed with its column label, so use short indices instead of names until the end.
    long_df = (
        unpivot_sample(first_df, True)
        .union(unpivot_sample(second_df, False))
        .where("value IS NOT NULL")
    )
    freq_df = summarize(
        long_df,
        ["feature", "value"],
        in_first="count_if(is_first)",
        in_second="count_if(NOT is_first)",
    )
    ranked_df = running_totals(
        store(freq_df, "sample-frequencies"),
        ["feature"],
        ["value"],
        ["in_first", "in_second"],
    )
    diff = "try_divide(running_in_first, total_in_first) - try_divide(running_in_second, total_in_second)"
    distances_df = summarize(
        ranked_df,
        ["feature"],
        first_count="sum(in_first)",
        second_count="sum(in_second)",
        distance=f"max(abs({diff}))",
    )
    named_df = distances_df.withColumn(
        "feature", F.lit(list(columns))[F.col("feature").cast("int")]
    )
    return fill_missing_groups(
        named_df, "feature", columns, counts=["first_count", "second_count"]
    )
