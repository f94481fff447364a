"""Statistical profiles of the gold table."""

from pyspark.sql import DataFrame, SparkSession

from busbar.operators.quality import column_profile
from busbar.plans import exploration
from busbar.queries.common import build_warehouse, load_gold_demand, gold_rows
from busbar.runtime import materialize
from busbar.schemas import READING_KEY, TARGET


def gold_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table, save all its profiles, and list them with their row counts."""
    return exploration.run(build_warehouse(spark, data_dir))


def gold_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position, data type and missing values of every gold column."""
    return column_profile(gold_rows(spark, data_dir))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, dispersion, min, max and exact quartiles of the five main gold columns."""
    return exploration.describe_features(gold_rows(spark, data_dir))


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the five main gold columns using a single-pass quantile sketch."""
    return exploration.approx_feature_quartiles(gold_rows(spark, data_dir))


def demand_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms and medians of demand, log demand and the demand ratio."""
    return exploration.demand_histograms(load_gold_demand(spark, data_dir))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram and median for each of eleven gold columns."""
    return exploration.feature_histograms(gold_rows(spark, data_dir))


def peak_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand histograms for peak and off-peak hours."""
    return exploration.peak_histograms(load_gold_demand(spark, data_dir))


def demand_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose demand lies outside the interquartile range (IQR) fences."""
    return exploration.demand_outliers(
        materialize(load_gold_demand(spark, data_dir).select(*READING_KEY, TARGET))
    )


def demand_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for demand: quartiles, IQR fences, whiskers and outlier rate."""
    return exploration.demand_box_stats(load_gold_demand(spark, data_dir))


def weather_demand_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 5,000 gold rows for plotting demand against weather."""
    gold_df = gold_rows(spark, data_dir, generation=False).select(
        *READING_KEY, *exploration.SAMPLED_COLUMNS
    )
    return exploration.weather_demand_sample(materialize(gold_df))


def demand_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and exact median demand per region."""
    return exploration.demand_by_region(load_gold_demand(spark, data_dir))


def demand_time_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean demand by hour of day, day of week and month."""
    return exploration.demand_time_patterns(load_gold_demand(spark, data_dir))


def peak_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean demand for all 24 hours, split into peak and off-peak."""
    return exploration.peak_hour_profile(load_gold_demand(spark, data_dir))


def renewable_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's mean renewable share and solar, wind and coal output with the cross-region average."""
    return exploration.renewable_mix_by_region(
        gold_rows(spark, data_dir, weather=False)
    )


def renewable_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean renewable share by hour of day across all regions."""
    return exploration.renewable_by_hour(gold_rows(spark, data_dir, weather=False))


def weekend_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each region's mean demand and renewable share into weekday and weekend columns."""
    return exploration.weekend_pivot(gold_rows(spark, data_dir, weather=False))


def anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate of demand spikes above the trailing mean, per region and overall."""
    return exploration.anomaly_rates(load_gold_demand(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between fifteen gold columns."""
    return exploration.correlation_matrix(gold_rows(spark, data_dir))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank fourteen gold columns by their correlation with demand."""
    return exploration.target_correlations(gold_rows(spark, data_dir))
