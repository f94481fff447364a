"""Exploratory analysis job: compute the data for every chart of the gold table. Rounding is half-even."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busbar.functions import times
from busbar.functions.energy import SPIKE_RATIO
from busbar.operators import correlation, distributions
from busbar.operators.frames import summarize, with_formulas
from busbar.operators.keys import sample_rows
from busbar.operators.quality import column_profile
from busbar.runtime import map_concurrently, materialize, small_frame
from busbar.schemas import READING_KEY, TARGET
from busbar.storage.warehouse import GOLD_FEATURES, Warehouse

# Gold columns covered by each type of report.
KEY_COLUMNS = (
    "demand_mwh",
    "demand_lag_24h",
    "temperature_2m",
    "renewable_pct",
    "demand_vs_roll_mean",
)
HISTOGRAM_COLUMNS = (
    "demand_mwh",
    "demand_lag_1h",
    "demand_lag_24h",
    "demand_lag_168h",
    "demand_roll_mean_24h",
    "demand_roll_std_24h",
    "temperature_2m",
    "wind_speed_10m",
    "shortwave_radiation",
    "renewable_pct",
    "demand_vs_roll_mean",
)
CORRELATED_COLUMNS = (
    *HISTOGRAM_COLUMNS,
    "heating_degrees",
    "cooling_degrees",
    "is_weekend",
    "is_peak_hour",
)
SAMPLED_COLUMNS = (
    "demand_mwh",
    "temperature_2m",
    "wind_speed_10m",
    "shortwave_radiation",
    "heating_degrees",
)
DEMAND_BINS = {"demand_mwh": 40, "demand_log": 40, "demand_vs_roll_mean": 50}


def describe_features(gold: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the key features."""
    return distributions.describe(gold, KEY_COLUMNS, known=known)


def approx_feature_quartiles(gold: DataFrame) -> DataFrame:
    """Compute approximate quartiles of the key features in a single pass."""
    return distributions.approximate_quartiles(gold, KEY_COLUMNS).drop("null_count")


def _histograms_with_median(
    gold: DataFrame, bins: Mapping[str, int], known: DataFrame | None
) -> DataFrame:
    frequencies_df = distributions.column_value_counts(gold, list(bins), known=known)
    histograms_df = distributions.histograms(frequencies_df, "feature", bins)
    return histograms_df.join(
        distributions.quantiles(frequencies_df, "feature", {"median": 0.5}), "feature"
    )


def demand_histograms(gold: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Compute histograms and medians of demand, log demand and the ratio of demand to its rolling mean."""
    return _histograms_with_median(gold, DEMAND_BINS, known)


def feature_histograms(
    gold: DataFrame,
    columns: Sequence[str] = HISTOGRAM_COLUMNS,
    bins: int = 35,
    known: DataFrame | None = None,
) -> DataFrame:
    """Compute the histogram and median of each column, ignoring nulls."""
    return _histograms_with_median(gold, dict.fromkeys(columns, bins), known)


def peak_histograms(gold: DataFrame, bins: int = 40) -> DataFrame:
    """Compute demand histograms for peak and off-peak hours, each with its own bin edges."""
    frequencies_df = distributions.value_counts(gold, "is_peak_hour", TARGET)
    return distributions.histograms(frequencies_df, "is_peak_hour", {0: bins, 1: bins})


def demand_outliers(gold: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return readings outside the IQR fences of demand across all regions. `gold` is read twice."""
    return distributions.outlier_rows(
        gold.select("timestamp", "region", TARGET), TARGET, known=known
    )


def demand_box_stats(gold: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Compute the quartiles, fences, whiskers and outlier rate of demand across all regions."""
    return distributions.box_stats(gold, TARGET, known=known)


def weather_demand_sample(
    gold: DataFrame, size: int = 5000, seed: int = 42
) -> DataFrame:
    """Return a reproducible uniform sample for plotting demand against weather. `gold` is read twice."""
    return sample_rows(
        gold.select("timestamp", "region", *SAMPLED_COLUMNS), READING_KEY, size, seed
    )


def demand_by_region(gold: DataFrame) -> DataFrame:
    """Compute mean and exact median demand per region, sorted by descending mean."""
    frequencies_df = distributions.value_counts(gold, "region", TARGET)
    means_df = summarize(
        frequencies_df,
        ["region"],
        mean="sum(value * frequency) / sum(frequency)",
        row_count="sum(frequency)",
    )
    return (
        means_df.join(
            distributions.quantiles(frequencies_df, "region", {"median": 0.5}), "region"
        )
        .selectExpr(
            "region",
            "bround(mean) AS mean_demand_mwh",
            "bround(median) AS median_demand_mwh",
            "row_count",
        )
        .orderBy(F.desc("mean_demand_mwh"), "region")
    )


def demand_time_patterns(gold: DataFrame) -> DataFrame:
    """Compute mean demand by hour, weekday and month, along with the unweighted mean of each pattern."""
    calendar_df = gold.selectExpr(
        TARGET,
        "hour_of_day AS hour",
        "day_of_week AS weekday",
        "month_of_year AS month",
    )
    means_df = summarize(
        calendar_df.unpivot(TARGET, ["hour", "weekday", "month"], "pattern", "slot"),
        ["pattern", "slot"],
        mean_demand_mwh=f"avg({TARGET})",
    )
    label_expr = (
        f"CASE pattern WHEN 'weekday' THEN get(array{times.WEEKDAY_NAMES}, slot - 1) "
        f"WHEN 'month' THEN get(array{times.MONTH_NAMES}, slot - 1) END"
    )
    pattern_mean_expr = (
        "avg(mean_demand_mwh) OVER (PARTITION BY pattern) AS pattern_mean_mwh"
    )
    return means_df.selectExpr(
        "pattern",
        "slot",
        f"{label_expr} AS label",
        "mean_demand_mwh",
        pattern_mean_expr,
    )


def peak_hour_profile(gold: DataFrame) -> DataFrame:
    """Compute mean demand for all 24 hours, split into peak and off-peak. Hours without data default to 0."""
    hours_df = gold.sparkSession.sql("SELECT explode(sequence(0, 23)) AS hour_of_day")
    means_df = hours_df.join(
        summarize(gold, ["hour_of_day"], mean=f"avg({TARGET})"), "hour_of_day", "left"
    )
    flagged_df = with_formulas(
        means_df,
        {
            "is_peak_hour": times.is_peak_hour("hour_of_day"),
            "mean": "coalesce(mean, 0D)",
        },
    )
    return flagged_df.selectExpr(
        "hour_of_day",
        "is_peak_hour",
        "IF(is_peak_hour = 0, mean, 0D) AS off_peak_mwh",
        "IF(is_peak_hour = 1, mean, 0D) AS peak_mwh",
        "mean AS mean_demand_mwh",
    )


def _with_global_aggregates(per_region_df: DataFrame, **aggregates: str) -> DataFrame:
    """Add aggregates computed across all regions to each region's row."""
    per_region_df = materialize(per_region_df)
    global_aggregates = (
        summarize(per_region_df, [], **aggregates).select(F.struct("*")).scalar()
    )
    return per_region_df.withColumn("overall", global_aggregates).select(
        *per_region_df.columns, "overall.*"
    )


def renewable_mix_by_region(gold: DataFrame) -> DataFrame:
    """Compute mean renewable share and solar, wind and coal output per region, plus the cross-region mean share."""
    columns = ("renewable_pct", "solar_gen_mwh", "wind_gen_mwh", "coal_gen_mwh")
    means_df = summarize(
        gold, ["region"], **{name: f"bround(avg({name}), 1)" for name in columns}
    )
    return _with_global_aggregates(
        means_df, all_regions_pct="avg(renewable_pct)"
    ).orderBy(F.desc("renewable_pct"), "region")


def renewable_by_hour(gold: DataFrame) -> DataFrame:
    """Compute mean renewable share by hour of day, not weighted by generation."""
    return summarize(gold, ["hour_of_day"], avg_renewable_pct="avg(renewable_pct)")


def weekend_pivot(gold: DataFrame) -> DataFrame:
    """Pivot mean demand and renewable share per region into weekday and weekend columns."""
    mean_exprs = {
        f"{day_type}_{column}": f"avg({column}) FILTER (WHERE is_weekend = {is_weekend})"
        for column in (TARGET, "renewable_pct")
        for is_weekend, day_type in enumerate(("weekday", "weekend"))
    }
    return summarize(gold, ["region"], **mean_exprs).orderBy(
        F.desc("weekday_demand_mwh"), "region"
    )


def anomaly_rates(gold: DataFrame, threshold: float = SPIKE_RATIO) -> DataFrame:
    """Compute how often demand exceeds `threshold` times its rolling mean, per region and overall."""
    anomaly_count_expr = f"count_if(demand_vs_roll_mean > {threshold}D)"
    rates_df = summarize(
        gold,
        ["region"],
        row_count="count(*)",
        anomaly_count=anomaly_count_expr,
        anomaly_rate=f"{anomaly_count_expr} / count(*)",
        anomaly_pct=f"bround({anomaly_count_expr} * 100 / count(*), 2)",
    )
    return _with_global_aggregates(
        rates_df,
        mean_region_pct="avg(anomaly_pct)",
        total_anomalies="sum(anomaly_count)",
        total_pct="sum(anomaly_count) * 100 / sum(row_count)",
    ).orderBy(F.desc("anomaly_rate"), "region")


def correlation_matrix(gold: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of `CORRELATED_COLUMNS`."""
    return correlation.correlation_matrix(gold, CORRELATED_COLUMNS)


def target_correlations(gold: DataFrame) -> DataFrame:
    """Rank the non-target `CORRELATED_COLUMNS` by their signed correlation with demand."""
    column_pairs = [(TARGET, name) for name in CORRELATED_COLUMNS if name != TARGET]
    return correlation.correlations(gold, column_pairs).selectExpr(
        "feature_b AS feature",
        "bround(correlation, 3) AS correlation",
        "row_number() OVER (PARTITION BY feature_a ORDER BY correlation DESC, feature_b) AS position",
    )


REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "gold_column_profile": column_profile,
    "describe_features": describe_features,
    "demand_histograms": demand_histograms,
    "feature_histograms": feature_histograms,
    "peak_histograms": peak_histograms,
    "demand_outliers": demand_outliers,
    "demand_box_stats": demand_box_stats,
    "demand_by_region": demand_by_region,
    "correlation_matrix": correlation_matrix,
    "target_correlations": target_correlations,
    "anomaly_rates": anomaly_rates,
    "renewable_mix_by_region": renewable_mix_by_region,
    "renewable_by_hour": renewable_by_hour,
    "demand_time_patterns": demand_time_patterns,
    "peak_hour_profile": peak_hour_profile,
    "weekend_pivot": weekend_pivot,
    "weather_demand_sample": weather_demand_sample,
}
# These reports accept precomputed value counts as `known`, so one pass over gold supplies the counts for all of them.
_FREQUENCY_BASED_REPORTS = (
    describe_features,
    demand_histograms,
    feature_histograms,
    demand_outliers,
    demand_box_stats,
)
_FREQUENCY_COLUMNS = sorted({*KEY_COLUMNS, *HISTOGRAM_COLUMNS, *DEMAND_BINS})


def run(warehouse: Warehouse) -> DataFrame:
    """Overwrite every report under `reports/` and return the report names with their saved row counts.

    The gold table's files are listed once, so all reports read the same snapshot.
    """
    gold = warehouse.rewritable(GOLD_FEATURES).read_existing()
    gold_row_count = gold.count()
    frequencies_df = distributions.column_value_counts(gold, _FREQUENCY_COLUMNS)

    def save_report(name: str) -> dict:
        report_fn = REPORTS[name]
        report_df = (
            report_fn(gold, known=frequencies_df)
            if report_fn in _FREQUENCY_BASED_REPORTS
            else report_fn(gold)
        )
        saved_df = warehouse.save(f"reports/{name}", report_df)
        return {
            "report": name,
            "row_count": saved_df.count(),
            "gold_rows": gold_row_count,
        }

    report_summaries = map_concurrently(warehouse.spark, save_report, REPORTS)
    return small_frame(
        warehouse.spark,
        report_summaries,
        "report string, row_count bigint, gold_rows bigint",
    )
