"""Test two-sample Kolmogorov-Smirnov (KS) distances."""

from busbar.operators.distributions import ks_distances
from tests.support import get_executed_plan, values


def test_ks_distance_is_computed_per_column_from_materialized_counts(spark):
    shifts = {f"c{11 - shift}": shift for shift in range(12)}
    base_df = spark.range(16, numPartitions=1).selectExpr(
        *(f"id AS {name}" for name in shifts)
    )
    shifted_df = base_df.selectExpr(
        *(f"{name} + {shift} AS {name}" for name, shift in shifts.items())
    )
    distances_df = ks_distances(base_df, shifted_df, list(shifts))
    assert "FileScan parquet" in get_executed_plan(distances_df)
    expected = sorted((name, 16, 16, shift / 16) for name, shift in shifts.items())
    assert (
        values(distances_df, "feature", "first_count", "second_count", "distance")
        == expected
    )
