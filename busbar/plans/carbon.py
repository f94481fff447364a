"""Day-ahead carbon intensity forecasts per region, and low-carbon windows for scheduling flexible demand."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busbar.functions import energy, times
from busbar.models import metrics
from busbar.models.ensemble import feature_array
from busbar.models.split import IS_TEST, IS_TRAIN, TrainTestSplit
from busbar.operators.frames import summarize, with_formulas
from busbar.operators.ordering import running_totals
from busbar.operators.pieces import (
    WEEK_COLUMN,
    repartition_by_key,
    repartition_for_size,
    repartition_by_region_week,
)
from busbar.runtime import run_concurrently, store
from busbar.schemas import READING_KEY
from busbar.storage.warehouse import Warehouse

ACTUAL_COLUMN = "carbon_g_per_kwh"
PREDICTED_COLUMN = "predicted_g_per_kwh"
RIDGE_PENALTY = 0.01
# Hours at or below this daily quantile of predicted intensity count as green.
GREEN_HOURS_FRACTION = 0.25

# The effect of weather is proportional to a grid's prior carbon intensity, so weather deltas are scaled by it.
_WEATHER_EXPRS = {
    "sun": energy.effective_solar("cloud_cover", "shortwave_radiation"),
    "wind": "wind_speed_10m",
    "temperature": "temperature_2m",
}
# Lag offsets in hours for each measure.
_LAG_HOURS = {
    "intensity": (24, 48, 168),
    "demand": (24, 48),
    **dict.fromkeys(_WEATHER_EXPRS, (24,)),
}
# Missing intensity lags are imputed with `known`: the most recent non-null lag, falling back to a mean.
_FEATURE_EXPRS = {
    "intensity_24h": "known",
    "intensity_48h": "coalesce(intensity_48h, known)",
    "intensity_168h": "coalesce(intensity_168h, known)",
    **{
        f"{name}_change": f"known * coalesce({name} - {name}_24h, 0D)"
        for name in _WEATHER_EXPRS
    },
    "demand_trend": "known * coalesce((demand_24h - demand_48h) / (demand_24h + demand_48h), 0D)",
    **times.cyclical_encoding("hour", "hour(timestamp)", 24),
    "is_weekend": times.is_weekend("dayofweek(timestamp)"),
}


def _aggregate_hourly(rows: DataFrame, **aggregates: str) -> DataFrame:
    """Aggregate to one row per region and clock hour. Input already partitioned by week is not reshuffled."""
    group_keys = (
        [*READING_KEY, WEEK_COLUMN] if WEEK_COLUMN in rows.columns else READING_KEY
    )
    return summarize(
        with_formulas(rows, {"timestamp": times.start_of_hour("timestamp")}),
        group_keys,
        **aggregates,
    ).drop(WEEK_COLUMN)


def compute_hourly_intensity(
    generation_df: DataFrame, emission_factors_df: DataFrame
) -> DataFrame:
    """Compute total `generation_mwh` and output-weighted mean `gco2_per_kwh` per region and clock hour.

    Expects cleaned generation data. Only positive readings of fuels in `emission_factors_df` are included,
    and hours without any are omitted.
    """
    positive_df = generation_df.where("generation_mwh > 0").join(
        emission_factors_df, "fuel_type"
    )
    weighted_mean_expr = "sum(generation_mwh * gco2_per_kwh) / sum(generation_mwh)"
    hourly_df = _aggregate_hourly(
        positive_df,
        generation_mwh="sum(generation_mwh)",
        gco2_per_kwh=weighted_mean_expr,
    )
    return hourly_df.select("timestamp", "region", "generation_mwh", "gco2_per_kwh")


def _with_hourly_lags(
    intensity_df: DataFrame, demand_df: DataFrame, weather_df: DataFrame, size: int = 0
) -> DataFrame:
    """Return all measures and their `<measure>_<hours>h` lags for each hour in `intensity_df` and 24 hours later.

    Needs only one shuffle, by region. Each region has one row per clock hour, so the date range bounds its size.
    `size` is the approximate total row count.
    """
    rows = intensity_df.withColumn("wanted", F.lit(True))
    for source_df in (demand_df, weather_df):
        rows = rows.unionByName(source_df, allowMissingColumns=True)
    measure_exprs = {
        name: f"max(IF(ahead = 0, {name}, NULL))"
        for name in rows.drop(*READING_KEY, "wanted").columns
    }
    partitioned_df = repartition_for_size(rows, ["region"], size)
    exploded_df = partitioned_df.selectExpr(
        "*", "explode(IF(wanted, array(0, 24), array(0))) AS ahead"
    )
    shifted_df = with_formulas(
        exploded_df, {"timestamp": "timestamp + make_dt_interval(0, ahead)"}
    )
    hourly_df = summarize(
        shifted_df, READING_KEY, wanted="max(wanted)", **measure_exprs
    )
    indexed_df = with_formulas(
        hourly_df,
        {"clock": "24L * unix_date(CAST(timestamp AS DATE)) + hour(timestamp)"},
    )
    window_spec = "PARTITION BY region ORDER BY clock"
    lag_exprs = {
        f"{name}_{hours}h": f"max({name}) OVER ({window_spec} RANGE BETWEEN {hours} PRECEDING AND {hours} PRECEDING)"
        for name, lags in _LAG_HOURS.items()
        for hours in lags
    }
    return with_formulas(indexed_df, lag_exprs).where("wanted").drop("wanted", "clock")


def build_model_inputs(
    intensity_df: DataFrame,
    demand_df: DataFrame,
    weather_df: DataFrame,
    split: TrainTestSplit = TrainTestSplit(),
) -> DataFrame:
    """Build the features and `split` label for each hour from `compute_hourly_intensity` and 24 hours later.

    `weather_df` is read several times. The other two inputs are read once, and their sizes are estimated from it.
    """
    hourly_dfs = (
        intensity_df.selectExpr(*READING_KEY, "gco2_per_kwh AS intensity"),
        _aggregate_hourly(demand_df, demand="avg(demand_mwh)"),
        _aggregate_hourly(
            repartition_by_region_week(weather_df),
            **{name: f"avg({expr})" for name, expr in _WEATHER_EXPRS.items()},
        ),
    )
    lagged_df = split.label(
        store(
            _with_hourly_lags(*hourly_dfs, size=len(hourly_dfs) * weather_df.count()),
            "carbon-rows",
        )
    )

    region_means_df = store(
        summarize(lagged_df.where(IS_TRAIN), ["region"], region_mean="avg(intensity)"),
        "carbon-means",
    )
    fallback_columns = (
        "intensity_24h",
        "intensity_48h",
        "intensity_168h",
        "region_mean",
    )
    baseline_intensity = F.coalesce(
        *fallback_columns, metrics.training_mean(lagged_df, "intensity")
    )
    feature_exprs = (f"{expr} AS {name}" for name, expr in _FEATURE_EXPRS.items())
    imputed_df = lagged_df.join(region_means_df, "region", "left").withColumn(
        "known", baseline_intensity
    )
    return imputed_df.selectExpr(
        "timestamp", "region", "split", f"intensity AS {ACTUAL_COLUMN}", *feature_exprs
    )


def forecast_intensity(
    warehouse: Warehouse,
    intensity_df: DataFrame,
    demand_df: DataFrame,
    weather_df: DataFrame,
    split: TrainTestSplit = TrainTestSplit(),
) -> DataFrame:
    """Fit a ridge regression on the training split of the `compute_hourly_intensity` output and predict all hours.

    Predictions extend one day past each region's last reading; the actual intensity is null for those hours.
    Saves the model, the predictions and the error metrics.
    """
    features_df = build_model_inputs(intensity_df, demand_df, weather_df, split)
    features_df = features_df.withColumn(
        "features", array_to_vector(feature_array(list(_FEATURE_EXPRS)))
    )
    train_df = features_df.where(f"{IS_TRAIN} AND {ACTUAL_COLUMN} IS NOT NULL")
    if train_df.isEmpty():
        raise ValueError(
            "There are no training hours with generation from a listed fuel."
        )
    ridge = LinearRegression(
        labelCol=ACTUAL_COLUMN,
        regParam=RIDGE_PENALTY,
        elasticNetParam=0.0,
        solver="normal",
    )
    model = ridge.fit(train_df)

    predictions_df = model.transform(features_df).selectExpr(
        "timestamp",
        "region",
        "split",
        ACTUAL_COLUMN,
        f"greatest(prediction, 0D) AS {PREDICTED_COLUMN}",
    )
    saved_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.save("forecasts/carbon_intensity", predictions_df),
        lambda: model.save(f"{warehouse.root}/models/carbon_intensity/{model.uid}"),
    )
    metrics_df = metrics.performance(
        saved_df.where(f"{ACTUAL_COLUMN} IS NOT NULL"),
        {"ridge": F.col(PREDICTED_COLUMN)},
        ACTUAL_COLUMN,
    )
    warehouse.save("forecasts/carbon_intensity_errors", metrics_df)
    return saved_df


def find_green_windows(
    predictions_df: DataFrame, quantile: float = GREEN_HOURS_FRACTION
) -> DataFrame:
    """Find windows of consecutive low-carbon hours per region.

    An hour qualifies if its predicted intensity is at or below the daily `quantile` and below the daily mean.
    `window_end` is the end of the last hour. `saving_pct` compares the window with the mean of the days it spans.
    `is_forecast` is true if the whole window falls after the training period.
    """
    partitioned_df = repartition_by_key(
        with_formulas(predictions_df, {"day": "CAST(timestamp AS DATE)"}),
        ["region", "day"],
    )
    daily_window = "OVER (PARTITION BY region, day)"
    green_hours_df = partitioned_df.selectExpr(
        *READING_KEY,
        "split",
        PREDICTED_COLUMN,
        f"avg({PREDICTED_COLUMN}) {daily_window} AS day_mean",
        f"percentile({PREDICTED_COLUMN}, {quantile}) {daily_window} AS day_limit",
        f"max({PREDICTED_COLUMN}) {daily_window} AS day_peak",
        "1 AS hours",
    ).where(
        f"{PREDICTED_COLUMN} <= day_limit AND {PREDICTED_COLUMN} < least(day_mean, day_peak)"
    )

    # Gaps and islands: the timestamp minus the running count of green hours is constant across consecutive hours.
    numbered_df = running_totals(
        store(green_hours_df, "green-hours"), ["region"], ["timestamp"], ["hours"]
    )
    return summarize(
        numbered_df.selectExpr(
            "*", "timestamp - running_hours * INTERVAL '1' HOUR AS run"
        ),
        ["region", "run"],
        window_start="min(timestamp)",
        window_end="max(timestamp) + INTERVAL '1' HOUR",
        hours="count(*)",
        **{PREDICTED_COLUMN: f"avg({PREDICTED_COLUMN})"},
        saving_pct=f"100 * (1 - sum({PREDICTED_COLUMN}) / sum(day_mean))",
        is_forecast=f"bool_and({IS_TEST})",
    ).drop("run")
