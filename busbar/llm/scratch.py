"""Scratch storage for the operators' intermediate tables."""

from pyspark.sql import DataFrame

from busbar import runtime

# Clean up a step's shuffle files once its result is written, and optimise skewed joins even if that adds a shuffle.
STEP_SETTINGS = (
    runtime.SHUFFLE_CLEANUP_SETTING,
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)


def store(df: DataFrame, step_name: str) -> DataFrame:
    """Write `df` to the shared directory and read it back, temporarily enabling any unset `STEP_SETTINGS`."""
    with runtime.switched_on(df.sparkSession, *STEP_SETTINGS):
        return runtime.store(df, step_name, compression=None)
