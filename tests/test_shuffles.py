"""Test shuffle behavior for large tables."""

from busbar.operators import pieces
from busbar.schemas import BRONZE_DEMAND, BRONZE_GENERATION


def test_partition_count_scales_with_row_count(spark, tiny_pieces, monkeypatch):
    monkeypatch.setattr(pieces, "IN_MEMORY_ROWS", 100)
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    assert (
        pieces.repartition_by_key(
            spark.range(100 * num_tasks), ["id"]
        ).rdd.getNumPartitions()
        > 0.8 * num_tasks
    )
