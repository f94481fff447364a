"""Gold job: build the 55-column feature table from cleaned demand, fuel mix and weather data.

Lags and window frames are named in hours but are row-based, and every frame includes the current row. The rolling
demand features therefore include the row's own label (target leakage).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busbar import schemas
from busbar.functions import energy, times
from busbar.functions.numbers import join_decimal, fast_round, split_decimal
from busbar.operators.frames import summarize, with_formulas
from busbar.operators.keys import first_per_member
from busbar.operators.pieces import estimate_size_and_skew
from busbar.operators.quality import null_report
from busbar.operators.trailing import (
    COPARTITIONED_JOIN_CONF,
    RollingStatistic,
    TrailingWindow,
    with_lags,
    with_rolling_stats,
)
from busbar.plans import silver
from busbar.runtime import run_concurrently, store, with_defaults
from busbar.schemas import GENERATION_FEATURES, READING_KEY, WEATHER_FEATURES
from busbar.storage.warehouse import (
    GOLD_FEATURES,
    SILVER_DEMAND,
    SILVER_GENERATION,
    SILVER_WEATHER,
    Warehouse,
)

# Maximum lookback of any feature. Each region's first rows lack this much history.
WARM_UP_ROWS = 168

# Fuel types that have a dedicated column.
FUEL_COLUMNS = {
    "solar_gen_mwh": "SUN",
    "wind_gen_mwh": "WND",
    "gas_gen_mwh": "NG",
    "coal_gen_mwh": "COL",
}

LAGS = {
    **{f"demand_lag_{offset}h": ("demand_mwh", offset) for offset in (1, 24, 168)},
    **{f"renewable_lag_{offset}h": ("renewable_pct", offset) for offset in (24, 168)},
}
ROLLING_STATS = {
    **{
        f"demand_roll_mean_{size}h": RollingStatistic("mean", "demand_mwh", size)
        for size in (6, 24, 168)
    },
    **{
        f"demand_roll_std_{size}h": RollingStatistic("std", "demand_mwh", size)
        for size in (6, 24)
    },
    "demand_roll_max_24h": RollingStatistic("max", "demand_mwh", 24),
    **{
        f"temp_roll_mean_{size}h": RollingStatistic("mean", "temperature_2m", size)
        for size in (24, 168)
    },
}
ROLLING_DECIMAL_PLACES = {"demand_mwh": 1, "temperature_2m": 2}

# Columns where nulls would affect the models most.
CHECKED_COLUMNS = (
    "demand_lag_1h",
    "demand_lag_24h",
    "demand_lag_168h",
    "demand_roll_mean_24h",
    "temperature_2m",
    "renewable_pct",
    "demand_vs_roll_mean",
)
WEATHER_FILLS_PATH = "gold/weather_fills"
# Bookmark where the refresh job records which bronze loads have been applied to the gold table.
APPLIED_LOADS = "gold_applied_loads"


def aggregate_fuel_mix(
    generation_df: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate cleaned generation into fuel group totals and renewable share per region and timestamp.

    Readings are summed as decimals of scale 9, so ties round the same way regardless of partitioning.
    `extra_keys` lists additional grouping columns.
    """
    fuel_filters = {
        "total_gen_mwh": "true",
        "renewable_gen_mwh": "is_renewable = 1",
        **{column: f"fuel_type = '{fuel}'" for column, fuel in FUEL_COLUMNS.items()},
    }
    decimal_parts = dict(zip(("units", "billionths"), split_decimal("generation_mwh")))
    sum_exprs = {
        f"{name}_{part}": f"sum(IF({fuel_filters[name]}, {part}, 0D))"
        for name in fuel_filters
        for part in decimal_parts
    }
    part_sums_df = summarize(
        with_formulas(generation_df, decimal_parts),
        [*extra_keys, *READING_KEY],
        **sum_exprs,
    )
    totals_df = with_formulas(
        part_sums_df,
        {
            name: join_decimal(f"{name}_units", f"{name}_billionths")
            for name in fuel_filters
        },
    )
    rounded_df = with_formulas(
        totals_df, {name: fast_round(name, 2) for name in fuel_filters}
    )
    share_exprs = {
        "renewable_pct": energy.renewable_pct("renewable_gen_mwh", "total_gen_mwh")
    }
    return with_formulas(rounded_df, share_exprs).select(*schemas.FUEL_MIX, *extra_keys)


def _left_join_columns(
    rows: DataFrame,
    right_df: DataFrame | None,
    columns: Sequence[str],
    join_keys: Sequence[str],
) -> DataFrame:
    if right_df is None:
        return rows.selectExpr(
            "*",
            *(
                f"CAST(NULL AS {schemas.GOLD_FEATURES[name]}) AS {name}"
                for name in columns
            ),
        )
    # Force a sort-merge join: both sides grow with the data, so neither should be broadcast based on a size estimate.
    return rows.join(
        right_df.select(*join_keys, *columns).hint("merge"), list(join_keys), "left"
    )


def join_observations(
    demand_df: DataFrame,
    fuel_mix_df: DataFrame | None,
    weather_df: DataFrame | None,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Left join fuel mix and weather onto cleaned demand by region and exact timestamp.

    The joined columns are null for unmatched rows. A source passed as None is not read and yields null columns.
    `extra_keys` lists additional join keys.
    """
    readings_df = demand_df.select("timestamp", "region", "demand_mwh", *extra_keys)
    join_keys = (*READING_KEY, *extra_keys)
    joined_df = _left_join_columns(
        _left_join_columns(readings_df, fuel_mix_df, GENERATION_FEATURES, join_keys),
        weather_df,
        WEATHER_FEATURES,
        join_keys,
    )
    return joined_df.selectExpr(
        *readings_df.columns, *GENERATION_FEATURES, *WEATHER_FEATURES
    )


def _with_window_features(rows: DataFrame, window: str) -> DataFrame:
    # Add the lags last so that the rounding and the row features end up in separate codegen stages. Combined,
    # they would generate one method too large for the JVM to JIT-compile, and run several times slower.
    rounding_exprs = {
        name: fast_round(name, ROLLING_DECIMAL_PLACES[stat.column])
        for name, stat in ROLLING_STATS.items()
    }
    return with_lags(
        with_formulas(with_rolling_stats(rows, window, ROLLING_STATS), rounding_exprs),
        window,
        LAGS,
    )


def _with_row_features(rows: DataFrame) -> DataFrame:
    rows = with_formulas(rows, times.calendar_parts("timestamp"))
    feature_exprs = {
        **calendar_region_exprs(),
        "demand_log": energy.demand_log("demand_mwh"),
        "temp_x_hour": energy.temp_x_hour("temperature_2m", "hour_of_day"),
        "heating_degrees": energy.heating_degrees("temperature_2m"),
        "cooling_degrees": energy.cooling_degrees("temperature_2m"),
        "demand_vs_roll_mean": energy.demand_vs_roll_mean(
            "demand_mwh", "demand_roll_mean_24h"
        ),
        "wind_power_potential": energy.wind_power_potential("wind_speed_10m"),
        "effective_solar": energy.effective_solar("cloud_cover", "shortwave_radiation"),
    }
    return rows.selectExpr(
        *(
            f"{feature_exprs.get(name, name)} AS {name}"
            for name in schemas.GOLD_FEATURES
        )
    )


def calendar_region_exprs() -> dict[str, str]:
    """Return SQL expressions for the features that depend only on calendar columns and region."""
    return {
        "is_weekend": times.is_weekend("day_of_week"),
        "is_peak_hour": times.is_peak_hour("hour_of_day"),
        **times.cyclical_encoding("hour", "hour_of_day", 24),
        **times.cyclical_encoding("month", "month_of_year", 12),
        **energy.region_flags("region", schemas.FLAGGED_REGIONS),
    }


def build_history_window(
    demand_df: DataFrame, source_df: DataFrame | None = None
) -> TrailingWindow:
    """Build the trailing window for lag and rolling features. `demand_df` may contain duplicate keys."""
    return TrailingWindow.over(demand_df, WARM_UP_ROWS, drawn_from=source_df)


def build_features(
    demand_df: DataFrame,
    fuel_mix_df: DataFrame | None = None,
    weather_df: DataFrame | None = None,
    window: TrailingWindow | None = None,
) -> DataFrame:
    """Build all 55 gold columns for every cleaned demand reading, including warm-up rows."""
    window = window or build_history_window(demand_df)
    return _with_row_features(
        window.apply(
            join_observations(demand_df, fuel_mix_df, weather_df), _with_window_features
        )
    )


def build_features_from_silver(
    demand_df: DataFrame, generation_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Build the same output as `build_features` from the stored silver tables.

    With `COPARTITIONED_JOIN_CONF` set, only the input tables are shuffled, once each.
    """
    window = build_history_window(demand_df)
    row_count = demand_df.count()
    return _build_features_from_partitioned(
        window,
        *(window.deal(df, row_count) for df in (demand_df, generation_df, weather_df)),
    )


def _build_features_from_partitioned(
    window: TrailingWindow,
    demand_df: DataFrame,
    generation_df: DataFrame,
    weather_df: DataFrame,
) -> DataFrame:
    joined_df = join_observations(
        demand_df,
        aggregate_fuel_mix(generation_df, window.piece_columns),
        weather_df,
        window.piece_columns,
    )
    return _with_row_features(window.apply_to_dealt(joined_df, _with_window_features))


def drop_warm_up(features_df: DataFrame) -> DataFrame:
    """Drop rows that lack a full lookback history."""
    return features_df.where(f"demand_lag_{WARM_UP_ROWS}h IS NOT NULL")


def build_features_from_bronze(
    demand_df: DataFrame,
    generation_df: DataFrame | None = None,
    weather_df: DataFrame | None = None,
    fill_values: silver.FillValues | None = None,
) -> DataFrame:
    """Clean bronze rows and pass them to `build_features` without persisting the silver layer.

    Missing weather values are imputed with `fill_values`, which defaults to the medians of `weather_df`.
    """

    def prepare_weather() -> DataFrame | None:
        if weather_df is None:
            return None
        if fill_values is None:
            return silver.clean_weather(weather_df)[0]
        return silver.impute_and_validate_weather(
            silver.deduplicate_weather(weather_df), fill_values
        )

    def prepare_demand_and_fuel_mix() -> tuple[DataFrame, DataFrame | None]:
        if generation_df is None:
            return silver.clean_demand(demand_df), None
        clean_demand_df, clean_generation_df = silver.clean_readings_copartitioned(
            demand_df, generation_df
        )
        return clean_demand_df, aggregate_fuel_mix(clean_generation_df)

    clean_weather_df, window, demand_and_fuel_mix = run_concurrently(
        demand_df.sparkSession,
        prepare_weather,
        lambda: build_history_window(silver.filter_valid_demand(demand_df), demand_df),
        prepare_demand_and_fuel_mix,
    )
    return build_features(*demand_and_fuel_mix, clean_weather_df, window)


def materialize_from_bronze(
    bronze: silver.BronzeRows, columns: Sequence[str], purpose: str
) -> DataFrame:
    """Materialize the selected gold columns directly from bronze rows.

    Demand and generation are shuffled once; cleaning, joins and window functions all reuse that partitioning.
    """
    spark = bronze.demand.sparkSession
    demand_df, generation_df = silver.filter_valid_demand(
        bronze.demand
    ), silver.filter_valid_generation(bronze.generation)
    (
        (weather_df, _),
        window,
        (demand_size, is_demand_skewed),
        (generation_size, is_generation_skewed),
    ) = run_concurrently(
        spark,
        lambda: silver.clean_weather(bronze.weather),
        lambda: build_history_window(demand_df, bronze.demand),
        lambda: estimate_size_and_skew(bronze.demand, READING_KEY),
        lambda: estimate_size_and_skew(bronze.generation, READING_KEY),
    )
    estimated_rows = int(max(demand_size, generation_size))
    partition_keys = window.piece_columns
    # Deduplicate skewed inputs before repartitioning so that a hot key's duplicates do not all land in one task.
    demand_df = window.deal(
        silver.deduplicate_demand(demand_df) if is_demand_skewed else demand_df,
        estimated_rows,
    )
    generation_df = window.deal(
        (
            silver.deduplicate_generation(generation_df)
            if is_generation_skewed
            else generation_df
        ),
        estimated_rows,
    )
    demand_df = first_per_member(
        demand_df, ("region", *partition_keys), "timestamp", silver.DEMAND_PRECEDENCE
    )
    generation_df = first_per_member(
        generation_df,
        (*READING_KEY, *partition_keys),
        "fuel_type",
        silver.GENERATION_PRECEDENCE,
    )
    features_df = _build_features_from_partitioned(
        window,
        demand_df,
        silver.enrich_generation(generation_df),
        window.deal(weather_df, estimated_rows),
    )
    with with_defaults(spark, COPARTITIONED_JOIN_CONF):
        return store(drop_warm_up(features_df).select(*columns), purpose)


def run(warehouse: Warehouse) -> DataFrame:
    """Rebuild the gold table from the stored silver tables and expose it to SQL.

    Saves and returns a report of row counts before and after dropping warm-up rows, and of nulls in `CHECKED_COLUMNS`.
    """
    demand_df, generation_df, weather_df = (
        warehouse.rewritable(spec).read_existing()
        for spec in (SILVER_DEMAND, SILVER_GENERATION, SILVER_WEATHER)
    )
    gold_table = warehouse.rewritable(GOLD_FEATURES)
    # Silver may lack loads that the refresh job has applied, so clear the bookmark to force a full refresh.
    warehouse.bookmark(APPLIED_LOADS).set(None)
    with with_defaults(warehouse.spark, COPARTITIONED_JOIN_CONF):
        gold_table.replace(
            drop_warm_up(
                build_features_from_silver(demand_df, generation_df, weather_df)
            )
        )

    report_df = null_report(gold_table.read().select(*CHECKED_COLUMNS)).withColumn(
        "rows_before_warm_up", demand_df.agg(F.count("*")).scalar()
    )
    saved_report_df, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.save("gold/build_report", report_df),
        lambda: warehouse.save(
            WEATHER_FILLS_PATH, warehouse.saved(silver.WEATHER_FILLS)
        ),
        lambda: warehouse.expose(gold_table),
    )
    return saved_report_df
